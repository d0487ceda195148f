"""Assemble and number the records of CSV files that are read in parallel blocks.

A line feed inside quotes does not end a record, and a block alone cannot tell whether it starts inside quotes.
Each line is therefore scanned for both start states, giving a transition from start state to end state. The
transitions are composed in a prefix scan, first over the lines of each block and then over the blocks of each file
(one row per block). This yields each block's actual start state and the number of records that precede it.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    last,
    lead,
    left,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from flatledger.functions.csv_text import has_unclosed_quote
from flatledger.operators.skew import join_lookup
from flatledger.scratch import materialize, materialize_with_stats

_LINE_COLUMNS = ["file_size", "block", "index", "line"]
_BOM_BYTES = 3


def assemble_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct files in `lines` and their records, split as in `csv_text`, with a 0-based `record_no`.

    `lines` is the output of `read_file_lines`; columns other than `_LINE_COLUMNS` identify the file.
    """
    keys = [name for name in lines.columns if name not in _LINE_COLUMNS]
    scanned = materialize(_scan_quote_states(lines, keys))
    blocks = materialize_with_stats(
        _resolve_block_offsets(scanned.filter("is_last"), keys)
    )
    joined = join_lookup(scanned, blocks, [*keys, "block"], ["index"])

    def resolve_pair(name: str) -> Column:
        return when(col("begins_quoted"), col(f"{name}.if_quoted")).otherwise(
            col(f"{name}.if_plain")
        )

    line = col("line")
    is_unterminated = col("is_last") & col("is_cut_off")
    starts_quoted = resolve_pair("before")
    ends_quoted = resolve_pair("after")
    text = (
        when(is_unterminated, line)
        .when(ends_quoted, concat(line, lit("\n")))
        .otherwise(_strip_carriage_return(line))
    )
    # A final line holding only a carriage return was counted as empty, but it is a record if no line feed follows.
    is_uncounted = is_unterminated & ~starts_quoted & (line == "\r")
    parts = joined.select(
        *keys,
        (
            col("n_earlier") + resolve_pair("n_begun") + is_uncounted.cast("int") - 1
        ).alias("record_no"),
        struct("block", "index", text.alias("text")).alias("part"),
        (starts_quoted | ends_quoted).alias("is_partial"),
    )
    single_line_records = parts.filter("not is_partial and part.text != ''").select(
        *keys, "record_no", "part.text"
    )
    concatenated_text = array_join(sort_array(collect_list("part"))["text"], "")
    multiline_records = (
        parts.filter("is_partial").groupBy(*keys, "record_no").agg(concatenated_text)
    )
    return blocks.rows.select(*keys).distinct(), single_line_records.union(
        multiline_records
    ).toDF(*keys, "record_no", "record")


def _scan_quote_states(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Add each line's `before` and `after` quote states and running record count `n_begun`, for both block start states."""
    block_window = Window.partitionBy(*keys, "block").orderBy("index")
    line = col("line")
    stays_quoted = ~line.contains('"') | has_unclosed_quote(concat(lit('"'), line))
    transitions = _with_previous_state(
        lines.withColumn("step", _state_pair(has_unclosed_quote(line), stays_quoted)),
        block_window,
    )

    start_states = [col("before.if_plain"), col("before.if_quoted")]
    end_states = [
        when(quoted, col("step.if_quoted")).otherwise(col("step.if_plain"))
        for quoted in start_states
    ]
    record_counts = [
        count_if(~quoted & ~line.isin("", "\r")).over(block_window)
        for quoted in start_states
    ]
    return transitions.withColumns(
        {
            "after": _state_pair(*end_states),
            "n_begun": _state_pair(*record_counts),
            "n_bytes": F.sum(octet_length(line) + 1).over(block_window),
            "is_last": lead("index").over(block_window).isNull(),
        }
    ).drop("step")


def _resolve_block_offsets(last_lines: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each block's `begins_quoted` state, record offset `n_earlier`, and whether it lacks a final line feed."""
    file_window = Window.partitionBy(*keys).orderBy("block")
    blocks = _with_previous_state(
        last_lines.drop("line", "before").withColumnRenamed("after", "step"),
        file_window,
    )
    begins_quoted = col("before.if_plain")
    n_records = when(begins_quoted, col("n_begun.if_quoted")).otherwise(
        col("n_begun.if_plain")
    )
    # `n_bytes` assumes a line feed after every line and excludes any byte-order mark.
    excess_bytes = F.sum("n_bytes").over(file_window) - col("file_size")
    return blocks.select(
        *keys,
        "block",
        begins_quoted.alias("begins_quoted"),
        (F.sum(n_records).over(file_window) - n_records).alias("n_earlier"),
        (
            lead("block").over(file_window).isNull()
            & excess_bytes.isin(1, 1 - _BOM_BYTES)
        ).alias("is_cut_off"),
    )


def _with_previous_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the quote state `before` each row's transition (`step`), for both initial states.

    A transition preserves the state, flips it, or resets it to a fixed value. The state is therefore the value of
    the last reset (or the initial state if there was none), flipped once for each flipping transition since.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    if_plain = col("step.if_plain")
    if_quoted = col("step.if_quoted")
    is_flipped = col("is_flipped")
    with_parity = transitions.withColumn(
        "is_flipped", count_if(if_plain & ~if_quoted).over(preceding_rows) % 2 == 1
    )
    base_state = last(
        when(if_plain == if_quoted, if_plain != is_flipped), ignorenulls=True
    ).over(preceding_rows)
    states = [
        coalesce(base_state, lit(initial)) != is_flipped for initial in (False, True)
    ]
    return with_parity.withColumn("before", _state_pair(*states)).drop("is_flipped")


def _state_pair(if_plain: Column, if_quoted: Column) -> Column:
    return struct(if_plain.alias("if_plain"), if_quoted.alias("if_quoted"))


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
