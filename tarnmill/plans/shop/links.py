"""Expiring and presigned image URLs. All timestamps are UTC."""

import hashlib
import hmac
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from urllib.parse import quote, urlencode, urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnmill.functions.text import percent_encode
from tarnmill.functions.times import timestamp_ntz_literal

STORE_CONFIG_PREFIX = "spark.tarnmill.store"
SIGNING_ALGORITHM = "AWS4-HMAC-SHA256"
MAX_SIGNED_LIFETIME = timedelta(days=7)


@dataclass(frozen=True)
class StoreCredentials:
    """Credentials for an S3-compatible object store."""

    key_id: str
    secret: str = field(repr=False)
    region: str = "us-east-1"


def get_store_config(
    store_keys: DataFrame, stage: str
) -> tuple[str, StoreCredentials] | None:
    """Return the bucket URL and credentials for a stage, or None if any value is missing.

    The configs `spark.tarnmill.store.url`, `.keyId`, `.secret` and `.region` override the table.
    """
    stage_config = store_keys.filter(F.col("stage") == stage).select(
        F.format_string("https://%s/%s", "host", "bucket"),
        "access_key_id",
        "secret_key",
        "region",
    )
    defaults = stage_config.first() or (None, None, None, StoreCredentials.region)
    url, *credentials = (
        store_keys.sparkSession.conf.get(f"{STORE_CONFIG_PREFIX}.{name}", default)
        for name, default in zip(("url", "keyId", "secret", "region"), defaults)
    )
    return (
        None if None in (url, *credentials) else (url, StoreCredentials(*credentials))
    )


def build_failing_links(images: DataFrame, expires_at: datetime) -> DataFrame:
    """Return a DataFrame that raises an error as soon as a `link` is evaluated.

    Used in place of `build_presigned_links` when no object store is configured.
    """
    error = F.raise_error(
        f"no store is on record, and {STORE_CONFIG_PREFIX}.* does not name one"
    )
    return _with_link(images, error.cast("string"), expires_at)


def build_expiring_links(
    images: DataFrame, base_url: str, issued_at: datetime, lifetime: timedelta
) -> DataFrame:
    """Build a `link` for each `relative_path`, with an expiry for the web server to enforce."""
    expires_at = issued_at + lifetime
    query = f"?expires={int(expires_at.replace(tzinfo=timezone.utc).timestamp())}"
    link = F.concat(F.lit(base_url.rstrip("/")), _encoded_path(), F.lit(query))
    return _with_link(images, link, expires_at)


def build_presigned_links(
    images: DataFrame,
    base_url: str,
    credentials: StoreCredentials,
    issued_at: datetime,
    lifetime: timedelta,
) -> DataFrame:
    """Build a presigned `link` (Signature Version 4) for each `relative_path` under `base_url`.

    Signing only requires hashing, so it runs as a column expression without calling the store.
    The secret key never appears in the query plan, but the signing key derived for the issue date
    does, so use credentials that can only read images.
    """
    if lifetime > MAX_SIGNED_LIFETIME:
        raise ValueError(f"a signed link lasts at most {MAX_SIGNED_LIFETIME.days} days")
    parsed_url = urlsplit(base_url.rstrip("/"))
    timestamp = f"{issued_at:%Y%m%dT%H%M%SZ}"
    scope = f"{issued_at:%Y%m%d}/{credentials.region}/s3/aws4_request"
    query_params = {
        "X-Amz-Algorithm": SIGNING_ALGORITHM,
        "X-Amz-Credential": f"{credentials.key_id}/{scope}",
        "X-Amz-Date": timestamp,
        "X-Amz-Expires": int(lifetime.total_seconds()),
        "X-Amz-SignedHeaders": "host",
    }
    query = urlencode(query_params, quote_via=quote)

    signing_key = f"AWS4{credentials.secret}".encode()
    for part in scope.split("/"):
        signing_key = hmac.digest(signing_key, part.encode(), "sha256")

    canonical_request = F.concat(
        F.lit(f"GET\n{parsed_url.path}"),
        _encoded_path(),
        F.lit(f"\n{query}\nhost:{parsed_url.netloc}\n\nhost\nUNSIGNED-PAYLOAD"),
    )
    string_to_sign = F.concat(
        F.lit(f"{SIGNING_ALGORITHM}\n{timestamp}\n{scope}\n"),
        F.sha2(canonical_request, 256),
    )
    link = F.concat(
        F.lit(parsed_url.geturl()),
        _encoded_path(),
        F.lit(f"?{query}&X-Amz-Signature="),
        _hmac_sha256(signing_key, string_to_sign),
    )
    return _with_link(images, link, issued_at + lifetime)


def _encoded_path() -> Column:
    return F.concat(
        F.lit("/"), percent_encode(F.col("relative_path"), keep_slashes=True)
    )


def _with_link(images: DataFrame, link: Column, expires_at: datetime) -> DataFrame:
    expiry = timestamp_ntz_literal(expires_at).alias("expires_at")
    return images.select("relative_path", link.alias("link"), expiry)


def _hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute a hex-encoded HMAC (RFC 2104). The key must be no longer than one block."""
    padded_key = key.ljust(hashlib.sha256().block_size, b"\0")
    inner_pad, outer_pad = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_pad, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_pad, inner_hash), 256)
