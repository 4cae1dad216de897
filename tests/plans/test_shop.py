import hashlib
import hmac
from datetime import datetime, timedelta
from decimal import Decimal
from functools import reduce
from urllib.parse import parse_qs, unquote, urlsplit

import pytest

from tarnmill.plans.shop import catalog, links, queries
from tarnmill.plans.shop.product_files import ProductFiles
from tarnmill.sources.inputs import SCHEMAS
from tests.support import assert_same_rows, column, get_physical_plan, rows, run_sql

PRODUCT_TEXTS = {
    "sizes.txt": "b;\r\n Z ;;\r\n",
    "band_lines.txt": "\r\nONE| Brow |Cuff|surplus;\r\nHALF|Brow;",
    "band_coordination.txt": "ONE=True^HALF=False^=",
    "upsell_mapping.csv": "h\nKid's,ONE\nKid's,HALF\n,ONE",
}

# Dummy credentials for testing.
CREDENTIALS = links.StoreCredentials("made-up-key", "made-up-secret", "eu-west-1")
ISSUED_AT = datetime(2024, 3, 10, 1, 30)


@pytest.fixture
def listed(frame):
    products = [("Kid's", "a.png", Decimal("64.5"))] * 2 + [
        (None, "a.png", None),
        ("X", "b", None),
    ]
    return catalog.product_list(
        frame(products, "color_or_style string, file_name string, price decimal(5, 2)"),
        frame([("a.png", "url")], "relative_path string, file_url string"),
    )


def test_duplicate_products_repeat_sizes_and_incomplete_upsell_uses_fallback(
    listed, files
):
    catalog_df = catalog.website_catalog(listed, ProductFiles(files(PRODUCT_TEXTS)))
    assert_same_rows(
        catalog_df.select("color_or_style", "size_list", "upsell_product_desc"),
        [
            ("Kid's", "Z | Z | b | b", "Consider: Brow & Cuff"),
            ("Kid's", "Z | Z | b | b", catalog.FALLBACK_UPSELL),
            (None, "Z | b", catalog.FALLBACK_UPSELL),
        ],
    )


def test_small_accessory_files_are_broadcast_with_auto_broadcast_disabled(
    listed, files, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    catalog_df = catalog.website_catalog(listed, ProductFiles(files(PRODUCT_TEXTS)))
    assert "SortMergeJoin" not in get_physical_plan(catalog_df)


def test_style_filter_is_safe_from_sql_injection(listed, files):
    catalog_df = catalog.website_catalog(listed, ProductFiles(files(PRODUCT_TEXTS)))
    assert (
        column(catalog.build_product_cards(catalog_df, "Kid's"), "price_label")
        == ["$64.50"] * 2
    )
    assert catalog.build_product_cards(catalog_df, "' OR ''='").isEmpty()


def test_catalog_is_empty_without_sizes(listed, files):
    no_sizes = ProductFiles(files(PRODUCT_TEXTS | {"sizes.txt": ";"}))
    assert catalog.explode_sizes(listed, no_sizes).isEmpty()
    assert catalog.website_catalog(listed, no_sizes).isEmpty()


def verify_presigned_url(link, secret):
    """Verify the SigV4 signature using only the URL and secret key, as an object store would."""
    url = urlsplit(link)
    query, signature = url.query.split("&X-Amz-Signature=")
    parameters = {name: value for name, [value] in parse_qs(query).items()}
    scope = parameters["X-Amz-Credential"].split("/")[1:]
    canonical_request = [
        "GET",
        url.path,
        query,
        f"host:{url.netloc}",
        "",
        "host",
        "UNSIGNED-PAYLOAD",
    ]
    digest = hashlib.sha256("\n".join(canonical_request).encode()).hexdigest()
    string_to_sign = "\n".join(
        ["AWS4-HMAC-SHA256", parameters["X-Amz-Date"], "/".join(scope), digest]
    )
    hmac_inputs = [part.encode() for part in (f"AWS4{secret}", *scope, string_to_sign)]
    return (
        reduce(lambda key, part: hmac.digest(key, part, "sha256"), hmac_inputs).hex()
        == signature
    )


def test_presigned_links_are_valid_and_do_not_leak_secret(files):
    images = files({"old/écru slim+fit*.png": None})
    bucket_url = "https://store.example/b/"
    signed_df = links.build_presigned_links(
        images, bucket_url, CREDENTIALS, ISSUED_AT, timedelta(hours=1)
    )
    [(path, link, expires_at)] = rows(signed_df)
    assert unquote(urlsplit(link).path) == f"/b/{path}"
    assert expires_at == datetime(2024, 3, 10, 2, 30)
    assert verify_presigned_url(link, CREDENTIALS.secret)
    assert not verify_presigned_url(
        link.replace("Expires=3600", "Expires=7200"), CREDENTIALS.secret
    )
    assert CREDENTIALS.secret not in get_physical_plan(signed_df) + repr(CREDENTIALS)


def test_presigned_links_reject_expiry_over_seven_days(files):
    with pytest.raises(ValueError, match="7 days"):
        links.build_presigned_links(
            files({}),
            "https://store.example",
            CREDENTIALS,
            ISSUED_AT,
            timedelta(days=8),
        )


def test_all_catalog_images_are_signed_with_session_credentials(
    spark, sf_dir, configure
):
    configure(
        {
            "spark.tarnmill.store.keyId": CREDENTIALS.key_id,
            "spark.tarnmill.store.secret": CREDENTIALS.secret,
        }
    )
    signed_rows = rows(queries.signed_image_links(spark, sf_dir))
    catalog_files = set(column(queries.product_catalog(spark, sf_dir), "file_name"))
    assert sorted(path for path, _, _ in signed_rows) == sorted(catalog_files)
    assert all(
        verify_presigned_url(link, CREDENTIALS.secret) for _, link, _ in signed_rows
    )


def test_links_use_store_keys_table_unless_url_is_overridden(spark, sf_dir, configure):
    [store] = run_sql("FROM store_keys WHERE stage = 'images'", sf_dir).to_pylist()
    link = queries.signed_image_links(spark, sf_dir).first().link
    assert link.startswith(f"https://{store['host']}/{store['bucket']}/")
    assert (
        verify_presigned_url(link, store["secret_key"])
        and store["access_key_id"] in link
    )

    configure({"spark.tarnmill.store.url": "https://other.example/b"})
    assert (
        queries.signed_image_links(spark, sf_dir)
        .first()
        .link.startswith("https://other.exa")
    )


def test_missing_store_config_fails_without_fallback_credentials(frame, files):
    assert links.get_store_config(frame([], SCHEMAS["store_keys"]), "images") is None
    with pytest.raises(Exception, match="no store is on record"):
        links.build_failing_links(files({"a.png": None}), ISSUED_AT).collect()
