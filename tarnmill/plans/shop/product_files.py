"""Read the shop's small product files in place, each with its own delimiters."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnmill.functions.text import null_if_empty, replace_literals
from tarnmill.sources.delimited import CSV_FORMAT, TextFile, TextFormat

SIZES = TextFile(
    "sizes.txt", TextFormat(None, ";", trimmed=True), "sizes_available string"
)
BAND_LINES = TextFile(
    "band_lines.txt",
    TextFormat("|", ";", trimmed=True),
    "product_code string, headband_description string, wristband_description string",
)
BAND_COORDINATION = TextFile(
    "band_coordination.txt",
    TextFormat("=", "^"),
    "product_code string, has_matching_sweatsuit string",
)
UPSELL_MAPPING = TextFile(
    "upsell_mapping.csv",
    CSV_FORMAT,
    "sweatsuit_color_or_style string, upsell_product_code string",
)


class ProductFiles:
    """The four product files as cleaned DataFrames, parsed from `relative_path` and `body` rows."""

    def __init__(self, files: DataFrame):
        self.sizes = _strip_line_breaks(SIZES.read(files)).dropna("all")
        self.band_lines = _strip_line_breaks(BAND_LINES.read(files)).dropna("all")
        self.band_coordination = BAND_COORDINATION.read(files).dropna("all")
        self.upsell_mapping = UPSELL_MAPPING.read(files)

    def create_views(self) -> None:
        """Register the three `.txt` files as temporary views."""
        self.sizes.createOrReplaceTempView("sweatsuit_sizes")
        self.band_lines.createOrReplaceTempView("sweatband_lines")
        self.band_coordination.createOrReplaceTempView("sweatband_coordination")

    def records(self) -> DataFrame:
        """Union the three `.txt` files as `file_name` and positional columns from `field_1` on."""
        dfs_by_file = {
            SIZES.name: self.sizes,
            BAND_LINES.name: self.band_lines,
            BAND_COORDINATION.name: self.band_coordination,
        }
        renamed_dfs = (
            df.select(
                F.lit(file_name).alias("file_name"),
                *(
                    F.col(column).alias(f"field_{i}")
                    for i, column in enumerate(df.columns, 1)
                ),
            )
            for file_name, df in dfs_by_file.items()
        )
        return reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), renamed_dfs
        )


def _strip_line_breaks(df: DataFrame) -> DataFrame:
    """Remove CRLFs from the first column, trim it and convert empty strings to null.

    Editors add a line break after the `;` delimiter, so it lands in the next record's first field.
    """
    first_col = df.columns[0]
    return df.withColumn(
        first_col,
        null_if_empty(F.trim(replace_literals(F.col(first_col), {"\r\n": ""}))),
    )
