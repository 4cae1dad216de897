"""Detect credentials in texts, using corpus frequency to separate live secrets from examples.

A key from a tutorial is pasted by many unrelated owners, while a leaked key belongs to one or two.
Each candidate is therefore hashed, and distinct repositories and owners are counted per hash across
the corpus. Raw secrets are never stored or shuffled. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnmill.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    join_documents,
    text_or_empty,
)
from tarnmill.operators.joins import lookup_join
from tarnmill.workspace import materialize


@dataclass(frozen=True)
class SecretType:
    """A credential format and the regex that detects it.

    Attributes:
        pattern: Regex matched left to right without overlap. The secret must end the match.
        group: Index of the capture group that contains the secret.
        shortest: Minimum secret length in characters. Matches with shorter secrets are dropped.
    """

    name: str
    pattern: str
    group: int = 0
    shortest: int = 1


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
BASE_SECRET_TYPES = (
    SecretType("assign", ASSIGNMENT_PATTERN, group=2, shortest=12),
    SecretType("access", "AKIA[A-Z0-9]{14,}"),
    SecretType("hex", "[0-9a-f]{16,}"),
)
# Documented token prefixes for several code hosting, chat, payment and cloud services.
TOKEN_PREFIXES = "gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza"
SECRET_TYPES = (
    *BASE_SECRET_TYPES,
    SecretType("prefixed", rf"(?:{TOKEN_PREFIXES})[\w-]{{16,}}"),
    SecretType("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    SecretType("url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, shortest=6),
    SecretType(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)",
        group=1,
        shortest=32,
    ),
)

PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|xxxx|123456789|^[$<{]"
)
MIN_DISTINCT_CHARS = 5


def find_secrets(
    docs: DataFrame,
    *,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Return one row per match of each of the `SECRET_TYPES` in each row of `docs`.

    The columns are `doc_id`, `text_hash`, `kind`, the match's `start` and `end` in code points, the
    secret's `start_byte` and `end_byte` (all zero-based, end-exclusive), `secret_sha256`,
    `n_owners`, `n_repositories` and a `verdict`:

    - `example`: shared by at least `example_owners` owners and `example_repositories` repositories.
    - `placeholder`: less common than that, but clearly a dummy value.
    - `live`: everything else.

    `owner` and `repository` are column names. Repositories are scoped to their owner, and null
    counts as a distinct owner or repository. Null and empty texts have no matches. Duplicate rows
    produce duplicate findings but do not increase the counts. Other columns are ignored.
    """
    matches = materialize(_matches(docs, owner, repository))
    occurrences = (
        matches.filter("is_secret")
        .select("secret_sha256", "owner", "repository")
        .distinct()
    )
    repos_per_owner = occurrences.groupBy("secret_sha256", "owner").count()
    secret_counts = repos_per_owner.groupBy("secret_sha256").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
    # Offsets are running sums over all matches, so drop short matches only after computing them.
    with_counts = lookup_join(
        matches, materialize(secret_counts), ["secret_sha256"], "left"
    )
    running_window = Window.partitionBy("row", "kind").orderBy("number")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = with_counts.withColumns(
        {
            "end": F.sum("advance").over(running_window),
            "end_byte": F.sum("advance_bytes").over(running_window),
        }
    )
    is_example = (F.col("n_owners") >= example_owners) & (
        F.col("n_repositories") >= example_repositories
    )
    verdict = F.when(is_example, "example").when(F.col("looks_live"), "live")
    return with_offsets.filter("is_secret").select(
        *DOCUMENT_KEY,
        "kind",
        (F.col("end") - F.col("length")).alias("start"),
        "end",
        (F.col("end_byte") - F.col("secret_bytes")).alias("start_byte"),
        "end_byte",
        "secret_sha256",
        "n_owners",
        "n_repositories",
        verdict.otherwise("placeholder").alias("verdict"),
    )


def redact(docs: DataFrame, findings: DataFrame, marker: str = "<SECRET>") -> DataFrame:
    """Replace the secrets in `findings` (rows returned by `find_secrets` for `docs`) with `marker`.

    Overlapping or adjacent secrets share one marker. All rows are preserved; only `text` changes.
    """
    secrets = findings.select(*DOCUMENT_KEY, "start_byte", "end_byte").distinct()
    span_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start_byte", "end_byte")
    covered_end = F.max("end_byte").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.struct(
        F.zeroifnull("covered").alias("start"), F.col("start_byte").alias("end")
    )
    starts_new_span = F.col("covered").isNull() | (
        F.col("covered") < F.col("start_byte")
    )
    retained_spans = (
        secrets.withColumn("covered", covered_end)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.when(starts_new_span, gap))).alias("kept"),
            F.max("end_byte").alias("rest"),
        )
    )

    def mask_secrets(data: Column) -> Column:
        segments = F.transform(
            "kept", lambda span: F.substr(data, span.start + 1, span.end - span.start)
        )
        parts = F.array_append(segments, F.substr(data, F.col("rest") + 1))
        return F.array_join(parts.cast("array<string>"), marker)

    # Cast to binary only once; bytes can be sliced at any offset without counting characters.
    text = F.col("document.text")
    redacted = F.transform(
        F.array(F.make_valid_utf8(text).cast("binary")), mask_secrets
    )[0]
    output_text = F.when(F.col("rest").isNull(), text).otherwise(redacted)
    joined = join_documents(docs, materialize(retained_spans), "left")
    return joined.select(
        F.col("document").withField("text", output_text).alias("new")
    ).select("new.*")


def _matches(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """Return every match, with its end offset relative to the end of the previous one of its type."""
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        *document_key(),
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        text_or_empty(),
    )
    match_array = F.flatten(
        F.array_compact(F.array(*map(_extract_matches, SECRET_TYPES)))
    )
    matches = texts.select(
        "row", *DOCUMENT_KEY, "owner", "repository", F.inline(match_array)
    )
    secret = F.col("secret")
    has_varied_chars = (
        F.size(F.array_distinct(F.split(secret, ""))) >= MIN_DISTINCT_CHARS
    )
    derived_cols = {
        "secret_sha256": F.sha2(secret, 256),
        "secret_bytes": F.octet_length(secret),
        "looks_live": has_varied_chars & ~secret.rlike(PLACEHOLDER_PATTERN),
    }
    return matches.filter(secret.isNotNull()).withColumns(derived_cols).drop("secret")


def _extract_matches(kind: SecretType) -> Column:
    def build_match_struct(part: Column, index: Column) -> Column:
        consumed_text = F.concat(part.gap, part.match)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            index.alias("number"),
            F.length(consumed_text).alias("advance"),
            F.octet_length(consumed_text).alias("advance_bytes"),
            F.length(part.match).alias("length"),
            (F.length(part.secret) >= kind.shortest).alias("is_secret"),
            part.secret.alias("secret"),
        )

    parts = F.arrays_zip(
        F.split("text", kind.pattern).alias("gap"),
        F.regexp_extract_all("text", F.lit(kind.pattern), 0).alias("match"),
        F.regexp_extract_all("text", F.lit(kind.pattern), kind.group).alias("secret"),
    )
    return F.when(
        F.col("text").rlike(kind.pattern), F.transform(parts, build_match_struct)
    )
