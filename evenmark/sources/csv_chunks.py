"""Find record boundaries in parallel for multi-line CSV files that are too large for one task.

Spark can split line-delimited files, but reads a multi-line CSV file in a single task, because a line alone does not
show whether it starts inside quotes. Each line does define a state transition: for either start state, it ends inside
or outside quotes. Transitions compose, so each chunk is first reduced to a single transition, and a prefix scan over
the chunks gives each its start state and its record, line and byte offsets. Chunks are then processed independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.sources.positions import with_source_position
from evenmark.workspace import tabled

# Single-line version of the CSV grammar in :mod:`evenmark.sources.csv_text`.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CLOSED_FIELD_PATTERN = rf'(?: *+"{_QUOTED_CONTENT_PATTERN}"|(?! *+"))[^,]*+'
_STAYS_UNQUOTED_PATTERN = rf"\A{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"
_ENDS_UNQUOTED_PATTERN = (
    rf'\A{_QUOTED_CONTENT_PATTERN}"[^,]*+(?:,{_CLOSED_FIELD_PATTERN})*+\z'
)
_CLOSING_QUOTE_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"'

_CHUNK_KEY = ("file_path", "chunk")
_CHUNK_WINDOW = "PARTITION BY file_path, chunk ORDER BY row"
_FILE_WINDOW = "PARTITION BY file_path ORDER BY chunk"


def read_lines(
    spark: SparkSession, path: str | list[str], larger_than: int = 0, **options: object
) -> DataFrame:
    """Read each LF-delimited line as ``value``, with its source position, from files over ``larger_than`` bytes."""
    lines = spark.read.options(**options).text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    return with_source_position(lines.filter(f"_metadata.file_size > {larger_than:d}"))


def split_records(lines: DataFrame) -> DataFrame:
    """Assemble the :func:`read_lines` output for uncompressed files into records, regardless of input split size.

    Each record has ``file_path``, ``record_no`` (0 for the header), ``record_text``, a 1-based ``first_line``,
    ``byte_offset`` and ``byte_length`` (including the line terminator). Empty lines between records are skipped. A
    quote that is never closed in the rest of the file is treated as literal text.
    """
    lines = tabled(_with_quote_transitions(lines))
    positioned_lines = _scan(
        _close_unterminated_quotes(
            lines.join(_compute_chunk_start_states(lines), list(_CHUNK_KEY))
        ),
        _CHUNK_WINDOW,
    ).selectExpr(
        "*",
        "coalesce(anchor, begins_inside) ^ flips AS inside",
        f"lines_before + row_number() OVER ({_CHUNK_WINDOW}) AS first_line",
        f"bytes_before + {_exclusive_running_sum('bytes', _CHUNK_WINDOW)} AS byte_offset",
    )
    # A carriage return is part of the line terminator only if a line feed follows, which the last line may lack.
    has_line_feed = "byte_offset + bytes <= file_size"
    numbered_lines = positioned_lines.filter(
        f"inside = 1 OR NOT (blank AND {has_line_feed})"
    ).selectExpr(
        "file_path",
        "file_size",
        f"records_before + {_exclusive_running_sum('1 - inside', _CHUNK_WINDOW)} - inside AS record_no",
        "first_line",
        "byte_offset",
        "bytes",
        "text",
        "inside = 0 AND from_outside = 0 AS whole",
    )
    multiline_records = (
        numbered_lines.filter("NOT whole")
        .groupBy("file_path", "file_size", "record_no")
        .agg(
            F.expr("min(first_line) AS first_line"),
            F.expr("min(byte_offset) AS byte_offset"),
            F.expr("sum(bytes) AS bytes"),
            F.expr(
                r"array_join(sort_array(collect_list(struct(first_line, text))).text, '\n') AS text"
            ),
        )
    )
    return (
        numbered_lines.filter("whole")
        .drop("whole")
        .unionByName(multiline_records)
        .selectExpr(
            "file_path",
            "record_no",
            rf"IF(endswith(text, '\r') AND {has_line_feed}, left(text, length(text) - 1), text) AS record_text",
            "first_line",
            "byte_offset",
            "least(bytes, file_size - byte_offset) AS byte_length",
        )
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add each line's end state (1 = inside quotes) for both start states, as ``from_outside`` and ``from_inside``."""
    text = F.make_valid_utf8("value")
    has_quote = F.col("value").contains('"')
    return lines.select(
        "file_path",
        "file_size",
        F.col("position.split").alias("chunk"),
        "position.row",
        text.alias("text"),
        F.expr("octet_length(value) + 1L AS bytes"),
        F.col("value").isin("", "\r").alias("blank"),
        (has_quote & ~text.rlike(_STAYS_UNQUOTED_PATTERN))
        .cast("int")
        .alias("from_outside"),
        (~has_quote | ~text.rlike(_ENDS_UNQUOTED_PATTERN))
        .cast("int")
        .alias("from_inside"),
        (has_quote & text.rlike(_CLOSING_QUOTE_PATTERN)).alias("can_close"),
    )


def _compute_chunk_start_states(lines: DataFrame) -> DataFrame:
    """Compute each chunk's ``begins_inside`` state and its record, line and byte offsets, without reading the text."""
    last_closing_lines = (
        lines.filter("can_close")
        .groupBy("file_path")
        .agg(F.expr("max(struct(chunk, row AS last_closing)) AS last"))
    )
    transitions = _close_unterminated_quotes(
        lines.join(
            last_closing_lines.select("file_path", "last.*"), list(_CHUNK_KEY), "left"
        )
    )
    per_state_aggs = []
    for start_state, state_name in enumerate(["outside", "inside"]):
        is_inside = f"(coalesce(anchor, {start_state}) ^ flips) = 1"
        per_state_aggs.append(
            f"max_by(IF({is_inside}, from_inside, from_outside), row) AS from_{state_name}"
        )
        per_state_aggs.append(
            f"count_if(NOT ({is_inside} OR blank)) AS records_from_{state_name}"
        )
    chunks = (
        _scan(transitions, _CHUNK_WINDOW)
        .groupBy(*_CHUNK_KEY, "file_size", "last_closing")
        .agg(
            *map(F.expr, ["count(*) AS lines", "sum(bytes) AS bytes", *per_state_aggs])
        )
    )
    # Spark silently strips a BOM. Detect it as three missing bytes, or two if the file has no trailing line feed.
    bom_length = "IF(file_size - sum(bytes) OVER (PARTITION BY file_path) >= 2, 3, 0)"
    record_count = "IF(begins_inside = 1, records_from_inside, records_from_outside)"
    start_states = (
        _scan(chunks, _FILE_WINDOW)
        .withColumn("begins_inside", F.expr("coalesce(anchor, 0) ^ flips"))
        .selectExpr(
            *_CHUNK_KEY,
            "last_closing",
            "begins_inside",
            f"{_exclusive_running_sum(record_count, _FILE_WINDOW)} AS records_before",
            f"{_exclusive_running_sum('lines', _FILE_WINDOW)} AS lines_before",
            f"{_exclusive_running_sum('bytes', _FILE_WINDOW)} + {bom_length} AS bytes_before",
        )
    )
    return tabled(start_states)


def _close_unterminated_quotes(lines: DataFrame) -> DataFrame:
    """Force each file's last line that can close a quote to end outside quotes, so no field stays open past it."""
    transition_columns = ("from_outside", "from_inside")
    return lines.withColumns(
        {
            name: F.expr(f"IF(row = last_closing, 0, {name})")
            for name in transition_columns
        }
    )


def _scan(transitions: DataFrame, window: str) -> DataFrame:
    """Run an exclusive prefix scan. Given initial state ``s``, each row starts in ``coalesce(anchor, s) ^ flips``.

    A transition preserves the state, flips it, or resets it to a constant. Only the last reset and later flips matter.
    """
    with_flips = transitions.selectExpr(
        "*",
        f"int({_exclusive_running_sum('int(from_outside > from_inside)', window)} % 2) AS flips",
    )
    reset_expr = "IF(from_outside = from_inside, from_outside ^ flips, NULL)"
    return with_flips.selectExpr(
        "*", f"last({reset_expr}, true) {_over_preceding_rows(window)} AS anchor"
    )


def _exclusive_running_sum(expr: str, window: str) -> str:
    return f"coalesce(sum({expr}) {_over_preceding_rows(window)}, 0)"


def _over_preceding_rows(window: str) -> str:
    return f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
