"""Clothing shop queries over the tables in a source directory."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from tarnmill.plans.shop import catalog, links
from tarnmill.plans.shop.product_files import ProductFiles
from tarnmill.sources.inputs import lookup_files, read_packed_files, read_input

PICTURES_URL = "https://files.example/images"


def load_sweatband_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the three custom-delimited product files in place and register each as a view."""
    product_files = ProductFiles(lookup_files(spark, sf_dir))
    product_files.create_views()
    return product_files.records()


def product_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per product and size (views `product_list` and `product_catalog`)."""
    products = _build_product_list(spark, sf_dir)
    products.createOrReplaceTempView("product_list")
    catalog_df = catalog.explode_sizes(
        products, ProductFiles(lookup_files(spark, sf_dir))
    )
    catalog_df.createOrReplaceTempView("product_catalog")
    return catalog_df


def website_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product with its sizes and upsell text (view `website_catalog`)."""
    product_files = ProductFiles(lookup_files(spark, sf_dir))
    catalog_df = catalog.website_catalog(
        _build_product_list(spark, sf_dir), product_files
    )
    catalog_df.createOrReplaceTempView("website_catalog")
    return catalog_df


def product_cards(
    spark: SparkSession, sf_dir: str, color_or_style: str | None = None
) -> DataFrame:
    """Build a display card for each product, optionally filtered by colour or style."""
    return catalog.build_product_cards(website_catalog(spark, sf_dir), color_or_style)


def catalog_image_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find products without an image, and images that are unused or empty."""
    return catalog.find_picture_mismatches(
        read_input(spark, sf_dir, "sweatsuits"), _list_pictures(spark, sf_dir)
    )


def expiring_image_links(
    spark: SparkSession,
    sf_dir: str,
    issued_at: datetime = datetime(2024, 4, 15),
    lifetime: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Generate an expiring URL for each product image."""
    return links.build_expiring_links(
        _list_pictures(spark, sf_dir), PICTURES_URL, issued_at, lifetime
    )


def signed_image_links(
    spark: SparkSession,
    sf_dir: str,
    issued_at: datetime | None = None,
    lifetime: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Generate a presigned URL for each catalog image using the object store's credentials."""
    images = (
        _build_product_list(spark, sf_dir)
        .selectExpr("file_name AS relative_path")
        .distinct()
    )
    issued_at = issued_at or datetime.now(timezone.utc).replace(
        tzinfo=None, microsecond=0
    )
    store_config = links.get_store_config(
        read_input(spark, sf_dir, "store_keys"), "images"
    )
    if store_config is None:
        return links.build_failing_links(images, issued_at + lifetime)
    return links.build_presigned_links(images, *store_config, issued_at, lifetime)


def _list_pictures(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_packed_files(spark, sf_dir, "images").drop("body")


def _build_product_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    return catalog.product_list(
        read_input(spark, sf_dir, "sweatsuits"), _list_pictures(spark, sf_dir)
    )
