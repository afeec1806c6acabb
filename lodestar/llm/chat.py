"""Chat formatting with a loss mask that is aligned to tokens.

A conversation is rendered as one string and encoded once, with the offsets of
its tokens. The spans of the assistant's texts and the spans of the tokens are
both sorted, so binary search finds the tokens of each text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lodestar.session import ship_package

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without any ``<|``: a backslash goes in, also behind backslashes that stand there already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """``role`` on one line and without control strings."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The whole conversation, and where the texts of the assistant stand in it."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head, text = f"{START}{escape_role(turn['role'] or '')}\n", escape(turn["text"] or "")
        if turn["role"] == "assistant":
            spans.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, END, "\n"]
        at += len(head) + len(text) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The role and text of each turn of a rendered conversation."""
    return [(unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def loss_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, list[dict]]:
    """Which tokens carry loss, and the characters under them, cut at the edges of each span."""
    mask, under = np.zeros(len(offsets), bool), []
    starts, ends = offsets[:, 0], offsets[:, 1]
    for start, end in spans:
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(starts, end, "left")
        if first < last and start < end:
            mask[first:last] = True
            under.append({"start": max(start, int(starts[first])), "end": min(end, int(ends[last - 1]))})
    return mask, under


@lru_cache(maxsize=1)
def _tokenizer(spec: str):
    from tokenizers import Tokenizer
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Tokenizer.from_str(spec)


_TOGETHER = 64  # conversations whose turns are in memory as objects at a time; their tokens are so one by one
_FORMATTED = pa.struct([("formatted", pa.string()), ("ids", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_())),
                        ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """An Arrow list of each array, without an object for each value."""
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), pa.array(np.concatenate(arrays)))


def encode_all(conversations: pa.Array, tokenizer) -> pa.Array:
    """The struct that ``format_conversations`` returns for each conversation, with few of them in memory as objects."""
    parts = [_encoded(conversations.slice(at, _TOGETHER), tokenizer) for at in range(0, len(conversations), _TOGETHER)]
    return pa.concat_arrays(parts) if parts else pa.array([], _FORMATTED)


def _encoded(conversations: pa.Array, tokenizer) -> pa.Array:
    texts, ids, masks, spans = [], [], [], []
    for turns in conversations.to_pylist():
        text, own = render(turns)
        tokens = tokenizer.encode(text, add_special_tokens=False)
        mask, under = loss_tokens(np.array(tokens.offsets, np.int64).reshape(-1, 2), own)
        texts.append(text)
        ids.append(np.array(tokens.ids, np.int32))
        masks.append(mask)
        spans.append(under)
    columns = [pa.array(texts, pa.string()), _lists(ids), _lists(masks), pa.array(spans, _FORMATTED.field("loss_spans").type)]
    return pa.StructArray.from_arrays(columns, fields=list(_FORMATTED))


def format_conversations(rows: DataFrame, tokenizer: str) -> DataFrame:
    """One row for each conversation of ``rows`` (conv_id, turn, role, text), ready for training.

    Returns conv_id, ``formatted``, the token ``ids`` of it, the mask ``loss``
    with a value for each token, and ``loss_spans``, the characters under the
    mask. Loss covers the texts of the role ``assistant`` and nothing else; a
    token that reaches over an edge counts with the characters inside. Control
    strings within roles and texts are escaped so that ``parse`` gives back the
    input. Turns are ordered by turn (null first), then role and text; null
    roles and texts are empty, rows with a null conv_id are one conversation,
    and repeated rows are repeated turns. ``tokenizer`` is the path of a file
    of the ``tokenizers`` library.
    """
    ship_package(rows.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        spec = rows.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("struct<formatted:string,ids:array<int>,loss:array<boolean>,loss_spans:array<struct<start:int,end:int>>>")
    def encode(conversations: pa.Array) -> pa.Array:
        return encode_all(conversations, _tokenizer(spec.value))

    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return (rows.groupBy("conv_id").agg(turns.alias("_turns"))
            .select("conv_id", encode("_turns").alias("_out")).select("conv_id", "_out.*"))
