"""Write a JSON array of any size as ordered part files and read it back in parallel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators.groups import number_rows
from pricetrail.session import make_iteration_materialiser

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches a bracket or comma outside a string, or the text between two of them. JSON strings never span lines.
_TOKEN_PATTERN = r'[\[\]{},]|(?:[^"\[\]{},]++|"(?:[^"\\]++|\\.)*+"?)++'


def write_array(df: DataFrame, sort_column: str, json_column: str, path: str) -> None:
    """Write ``json_column`` as a JSON array to the new folder ``path``, ordered by the unique ``sort_column``.

    Each element is written on its own line. Concatenating the files in filename order gives the full array.
    """
    max_sort_key = df.agg(F.max(sort_column)).first()[0]
    line = F.concat(
        F.lit("  "),
        json_column,
        F.when(F.col(sort_column) == F.lit(max_sort_key), "").otherwise(","),
    )
    bracket = F.when(F.col("id") < 0, "[").otherwise("]")
    brackets = df.sparkSession.range(-1, 2, step=2, numPartitions=1).select(
        "id", F.lit(None), bracket
    )
    lines = df.select(
        F.lit(0).alias("section"), sort_column, line.alias("value")
    ).union(brackets)
    lines.orderBy("section", sort_column).select("value").write.text(path)


def read_array(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array from a file or folder, returning each element's zero-based ``position`` and JSON ``text``.

    Any formatting is accepted. Lines are tokenised, a running sum over the brackets gives each token's
    nesting depth, and a running count of top-level commas gives its element index. Raises ValueError
    unless the input is exactly one complete array.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        ).alias("line"),
        F.regexp_extract_all(
            F.btrim("value", F.lit(_BYTE_ORDER_MARK)), F.lit(_TOKEN_PATTERN), 0
        ).alias("tokens"),
    )
    token = F.col("token")
    depth = F.col("depth")
    sort_columns = ["line", "place"]
    depth_delta = (
        F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
    )
    tokens = lines.select(
        F.lit(path).alias("array"),
        "line",
        F.posexplode("tokens").alias("place", "token"),
    )
    materialise_step = make_iteration_materialiser("json-array")
    tokens = materialise_step(
        tokens.filter(token.rlike(r"\S")).withColumn("step", depth_delta)
    )
    depth_df = number_rows(
        tokens, ["array"], sort_columns, "depth", "last_depth", weight="step"
    )

    is_start = (token == "[") & (depth == 1)
    is_end = (token == "]") & (depth == 0)
    depth_df = depth_df.withColumn("step", ((token == ",") & (depth == 1)).cast("int"))
    indexed_df = materialise_step(
        number_rows(
            depth_df, ["array"], sort_columns, "position", "commas", weight="step"
        )
    )
    *boundary_counts, num_commas = indexed_df.agg(
        F.count_if(is_start), F.count_if(is_end), F.count_if(depth < 1), F.max("commas")
    ).first()

    tokens_by_element = indexed_df.filter(
        (depth > 0) & ~is_start & (F.col("step") == 0)
    ).groupBy("position")
    element_json = F.array_join(
        F.sort_array(F.collect_list(F.struct(*sort_columns, "token")))["token"], " "
    )
    elements = materialise_step(tokens_by_element.agg(element_json.alias("text")))
    parsed_array = F.from_json(
        F.concat(F.lit("["), "text", F.lit("]")), "array<string>"
    )
    num_elements, num_valid = elements.agg(
        F.count("*"), F.count_if(F.array_size(parsed_array) == 1)
    ).first()
    if (
        boundary_counts != [1, 1, 1]
        or num_valid < num_elements
        or num_commas != max(num_elements - 1, 0)
    ):
        raise ValueError(f"not a JSON array: {path}")
    return elements
