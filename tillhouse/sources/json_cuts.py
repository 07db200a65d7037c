"""Split a large JSON file at commas, using only string state and nesting depth.

A top-level array is split between its elements. Any other value is rejected regardless, and is split at any depth
only to check whether it is valid JSON. A split point's context is the stack of brackets open at that offset, which is
used to complete each fragment into a standalone JSON value.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.shipping import ship_library
from tillhouse.sources.pieces import RangeReader, SplitStrategy

_DEPTH_DELTAS = np.zeros(256, np.int8)
_DEPTH_DELTAS[list(b"[{")], _DEPTH_DELTAS[list(b"]}")] = 1, -1
_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b'[]{},"'))
_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_TRANSITIONS_TYPE = pa.list_(
    pa.struct(
        [("in_string", pa.bool_()), ("closes", pa.int64()), ("opens", pa.string())]
    )
)
_SPLIT_POINT_TYPE = pa.struct([("offset", pa.int64()), ("context", pa.string())])


def complete_fragment_sql(fragment: str) -> str:
    """Return SQL that completes a JSON fragment by adding a placeholder 0 and missing brackets at each split point."""
    prefix = """replace(context, '{', '{"":') || '0'"""
    placeholder = """if(endswith(next_context, '{'), ',"":0', ',0')"""
    suffix = f"{placeholder} || translate(reverse(next_context), '[{{', ']}}')"
    return f"coalesce({prefix}, '') || {fragment} || coalesce({suffix}, '')"


def _find_split_points(blocks: DataFrame, read_ranges: RangeReader) -> DataFrame:
    ship_library(blocks.sparkSession)

    @F.arrow_udf("array<struct<in_string: boolean, closes: bigint, opens: string>>")
    def compute_transitions(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                [_compute_transition(data.as_py(), state) for state in (False, True)]
                for data in contents
            ],
            _TRANSITIONS_TYPE,
        )

    @F.arrow_udf("offset bigint, context string")
    def find_first_split_points(
        contents: pa.Array, in_string_flags: pa.Array, brackets: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                _find_first_split_point,
                contents.to_pylist(),
                in_string_flags.to_pylist(),
                brackets.to_pylist(),
            ),
            _SPLIT_POINT_TYPE,
        )

    transitions = read_ranges(blocks).select(
        *blocks.columns, compute_transitions("bytes").alias("effects")
    )
    schema = blocks.selectExpr(
        "*", "true AS in_string", "'' AS brackets", "0L AS stop"
    ).schema.toNullable()
    with_state = read_ranges(
        transitions.groupBy("file_no").applyInArrow(_propagate_parser_state, schema)
    )
    split_points = with_state.select(
        *blocks.columns,
        "stop",
        find_first_split_points("bytes", "in_string", "brackets").alias("found"),
    )
    return split_points.selectExpr(
        *blocks.columns, "stop", "start + found.offset AS cut", "found.context"
    )


def _propagate_parser_state(blocks: pa.Table) -> pa.Table:
    """Add the initial parser state to each block of a file. An unbalanced file gets ``stop`` 0 to skip reading it."""
    blocks = blocks.sort_by("start")
    states = []
    in_string = False
    brackets = ""
    is_malformed = False
    for transitions in blocks["effects"].to_pylist():
        states.append((in_string, brackets))
        in_string, close_count, opened_brackets = transitions[in_string].values()
        is_malformed |= close_count > len(brackets)
        brackets = _after(brackets, close_count, opened_brackets)
    stop_offsets = pa.array(
        [0 if is_malformed or in_string or brackets else None] * len(states), pa.int64()
    )
    metadata = blocks.drop_columns("effects")
    names = [*metadata.column_names, "in_string", "brackets", "stop"]
    return pa.table(
        [*metadata.columns, *map(pa.array, zip(*states, strict=True)), stop_offsets],
        names=names,
    )


def _scan_structural_bytes(
    block: bytes | None, in_string: bool
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the offsets and bytes of unquoted brackets and commas, and whether the block ends inside a string."""
    data = np.frombuffer(_ESCAPE.sub(b"__", block or b""), np.uint8)
    offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[data])
    is_quote = data[offsets] == ord('"')
    offsets = offsets[~is_quote & (np.cumsum(is_quote) % 2 == in_string)]
    return offsets, data[offsets], bool(is_quote.sum() % 2 != in_string)


def _compute_transition(block: bytes | None, in_string: bool) -> tuple[bool, int, str]:
    _, tokens, ends_in_string = _scan_structural_bytes(block, in_string)
    return ends_in_string, *_find_unmatched_brackets(tokens)


def _find_unmatched_brackets(tokens: np.ndarray) -> tuple[int, str]:
    """Return the number of unmatched closing brackets in ``tokens`` and the brackets left open."""
    depths = np.cumsum(_DEPTH_DELTAS[tokens])
    is_unclosed = (_DEPTH_DELTAS[tokens] > 0) & (
        depths == np.minimum.accumulate(depths[::-1])[::-1]
    )
    return -int(depths.min(initial=0)), tokens[is_unclosed].tobytes().decode()


def _after(brackets: str, close_count: int, opened_brackets: str) -> str:
    return brackets[: max(len(brackets) - close_count, 0)] + opened_brackets


def _find_first_split_point(
    block: bytes | None, in_string: bool, brackets: str
) -> tuple[int, str] | None:
    offsets, tokens, _ = _scan_structural_bytes(block, in_string)
    depths = len(brackets) + np.cumsum(_DEPTH_DELTAS[tokens])
    commas = np.flatnonzero(
        (tokens == ord(",")) & ((depths == 1) | brackets.startswith("{"))
    )
    return (
        (
            int(offsets[commas[0]]),
            _after(brackets, *_find_unmatched_brackets(tokens[: commas[0]])),
        )
        if len(commas)
        else None
    )


# The boundary pattern ensures that no block starts inside an escape sequence.
SPLITTING = SplitStrategy(boundary=r"[^\\]", find_cuts=_find_split_points)
