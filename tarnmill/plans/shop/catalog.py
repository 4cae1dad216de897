"""Build the product catalog with images, sizes and suggested accessories.

`images` is always a directory listing; image contents are never read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnmill.functions.text import replace_literals, title_case
from tarnmill.operators.joins import lookup_join, measure_total_bytes
from tarnmill.plans.shop.product_files import ProductFiles

# Default upsell text for colours with no matching headband and wristband set.
FALLBACK_UPSELL = "Consider: White, Black or Grey Sweat Accessories"


def product_name(path: Column) -> Column:
    """Derive a product name from an image path: `half-zip_TALL.png` becomes `Half-Zip Tall`."""
    return title_case(replace_literals(path, {"_": " ", ".png": ""})).alias(
        "product_name"
    )


def product_list(products: DataFrame, images: DataFrame) -> DataFrame:
    """Return products that have an image, deriving `product_name` from its file name."""
    image_urls = images.select(F.col("relative_path").alias("file_name"), "file_url")
    return lookup_join(products, image_urls, ["file_name"]).select(
        product_name(F.col("file_name")),
        "file_name",
        "color_or_style",
        "price",
        "file_url",
    )


def explode_sizes(products: DataFrame, files: ProductFiles) -> DataFrame:
    """Explode each `product_list` row into one row per size."""
    exploded = _with_sizes(products, files).withColumn(
        "sizes_available", F.explode("sizes")
    )
    return exploded.drop("sizes")


def website_catalog(products: DataFrame, files: ProductFiles) -> DataFrame:
    """Return one row per distinct product and suggested accessory, with a delimited size list.

    A product that is listed twice shows each size twice, consistent with `explode_sizes`.
    """
    columns = ("color_or_style", "price", "file_name", "file_url")
    product_counts = _with_sizes(products.groupBy(*columns).count(), files)
    repeated_sizes = F.transform(
        "sizes", lambda size: F.array_repeat(size, F.col("count").cast("int"))
    )
    catalog = product_counts.select(
        *columns, F.array_join(F.flatten(repeated_sizes), " | ").alias("size_list")
    )
    enriched = _with_accessories(catalog, files)
    band_text = F.expr(
        "concat('Consider: ', headband_description, ' & ', wristband_description)"
    )
    upsell = F.coalesce(band_text, F.lit(FALLBACK_UPSELL)).alias("upsell_product_desc")
    return enriched.select(*catalog.columns, upsell)


def build_product_cards(
    catalog: DataFrame, color_or_style: str | None = None
) -> DataFrame:
    """Build display cards for the given colour or style, or for all of them by default."""
    style = F.col("color_or_style")
    filtered = catalog.filter(
        style.isNotNull() if color_or_style is None else style == color_or_style
    )
    return filtered.distinct().select(
        style,
        "file_name",
        F.concat(F.lit("Our warm, comfortable, "), style, F.lit(" sweatsuit!")).alias(
            "caption"
        ),
        F.concat(F.lit("$"), F.col("price").cast("string")).alias("price_label"),
        "size_list",
        "upsell_product_desc",
        "file_url",
    )


def find_picture_mismatches(products: DataFrame, images: DataFrame) -> DataFrame:
    """Reconcile products with images, reporting `no_picture`, `no_product` or `empty_picture`."""
    with_file_name = products.dropna(subset="file_name")
    expected_files = with_file_name.groupBy("file_name").agg(
        F.count("*").alias("product_rows")
    )
    actual_files = images.select(
        F.col("relative_path").alias("file_name"), "size_bytes"
    )
    mismatch_type = (
        F.when(F.col("size_bytes").isNull(), "no_picture")
        .when(F.col("product_rows") == 0, "no_product")
        .when(F.col("size_bytes") == 0, "empty_picture")
    )
    joined = expected_files.join(actual_files, "file_name", "full").fillna(
        {"product_rows": 0}
    )
    return joined.select(
        "file_name", mismatch_type.alias("problem"), "product_rows"
    ).dropna()


def _with_sizes(products: DataFrame, files: ProductFiles) -> DataFrame:
    """Add all `sizes` as one sorted array to avoid cross joining products with sizes.

    The array is no larger than the single string that the sizes were parsed from.
    """
    sizes = files.sizes.agg(F.sort_array(F.collect_list("sizes_available"))).scalar()
    return products.withColumn("sizes", sizes).filter(F.array_size("sizes") > 0)


def _with_accessories(products: DataFrame, files: ProductFiles) -> DataFrame:
    """Left join products to accessory sets by colour, then to bands, keeping unmatched rows."""
    lookups_by_key = {
        "color_or_style": files.upsell_mapping.toDF("color_or_style", "code"),
        "code": files.band_coordination.withColumn("code", F.col("product_code")),
        "product_code": files.band_lines,
    }
    lookup_bytes = measure_total_bytes(*lookups_by_key.values())
    for join_key, lookup in lookups_by_key.items():
        products = lookup_join(
            products, lookup, [join_key], "left", right_bytes=lookup_bytes
        )
    return products
