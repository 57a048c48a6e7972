"""Format chat conversations as prefix trees so that shared leading turns are emitted only once.

Each tree is one training example, with its turns in depth-first order. A token's position id is
its position within its own conversation, and each turn attends only to the intervals covering
its ancestors and itself. The model's output for each branch therefore matches its output for that
conversation in isolation.

The turn template is `[INST]role[/INST]text</s>`. Roles and texts are escaped by doubling
backslashes and inserting a backslash after the first character of each control string.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardflow.llm.batches import arrow_schema, slice_batches
from wardflow.llm.corpus import null_to_empty
from wardflow.llm.encoding import CachingEncoder

ROLE_START = "[INST]"
ROLE_END = "[/INST]"
TURN_END = "</s>"

TREE_SCHEMA = (
    "input_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    "turns array<struct<start: int, stop: int, n_conversations: int, "
    "attends: array<struct<start: int, stop: int>>>>, "
    "conversations array<struct<conv_id: bigint, last_turn: int>>"
)
_DECODED_SCHEMA = "conv_id bigint, formatted string, loss_text string"
_TURNS_PER_SLICE = 4096
_DECODE_BATCH_SIZE = 256


def _make_escaper(tokenizer: Tokenizer) -> Callable[[str], str]:
    """Return a function that escapes template markers and the tokenizer's special tokens."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    markers = [
        ROLE_START,
        ROLE_END,
        TURN_END,
        *(t.content for t in added_tokens if t.special),
    ]
    marker_patterns = (
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
    )
    pattern = re.compile("|".join([r"\\", *marker_patterns]))
    return lambda text: pattern.sub(r"\g<0>\\", text)


def _unescape(text: Column | str) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


class _Turn(NamedTuple):
    """A formatted turn's token ids as bytes, and the token range included in the loss."""

    ids: bytes
    loss_start: int
    loss_stop: int

    @property
    def n_tokens(self) -> int:
        return len(self.ids) // 4


class _PrefixTree:
    """A prefix tree built incrementally from conversations added in depth-first order."""

    def __init__(self):
        self.n_tokens = 0
        self.conversations = []
        self._turns = []
        self._nodes = []
        self._branch = []

    def n_shared(self, turns: list[_Turn]) -> int:
        """Return the number of leading turns shared with the most recently added conversation."""
        matches = [self._turns[node] == turn for node, turn in zip(self._branch, turns)]
        return [*matches, False].index(False)

    def add(self, conv_id: int | None, turns: list[_Turn]) -> None:
        del self._branch[self.n_shared(turns) :]
        for turn in turns[len(self._branch) :]:
            start = self.n_tokens
            stop = self.n_tokens + turn.n_tokens
            attends = (
                [*self._nodes[self._branch[-1]]["attends"]] if self._branch else []
            )
            follows_parent = attends and attends[-1][1] == start
            attends.append((attends.pop()[0] if follows_parent else start, stop))
            self._branch.append(len(self._nodes))
            self._nodes.append(
                dict(start=start, stop=stop, n_conversations=0, attends=attends)
            )
            self._turns.append(turn)
            self.n_tokens = stop
        for node in self._branch:
            self._nodes[node]["n_conversations"] += 1
        self.conversations.append((conv_id, self._branch[-1]))

    def row(self) -> dict:
        positions = np.empty(self.n_tokens, np.int32)
        loss_mask = np.zeros(self.n_tokens, bool)
        for node, turn in zip(self._nodes, self._turns):
            n_attended = sum(stop - start for start, stop in node["attends"])
            token_slice = slice(node["start"], node["stop"])
            positions[token_slice] = np.arange(n_attended - turn.n_tokens, n_attended)
            loss_mask[token_slice][turn.loss_start : turn.loss_stop] = True
        return {
            "input_ids": np.frombuffer(
                b"".join(turn.ids for turn in self._turns), np.int32
            ),
            "position_ids": positions,
            "loss_mask": loss_mask,
            "turns": self._nodes,
            "conversations": self.conversations,
        }


def _sort_depth_first(turns_df: DataFrame) -> DataFrame:
    """Collect `turns` into one row per conversation, sorted so that shared prefixes are adjacent.

    Range partitioning avoids skew by spreading a very common first turn across many tasks.
    """
    turn = F.struct(
        F.isnull("turn"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    return (
        turns_df.groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn(
            "path", F.transform("turns", lambda turn: F.xxhash64(turn.role, turn.text))
        )
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .drop("path")
    )


def format_as_trees(
    turns_df: DataFrame,
    tokenizer: Tokenizer,
    loss_role: str = "assistant",
    max_tokens: int = 32_768,
    max_conversations: int = 4_096,
) -> DataFrame:
    """Merge conversations (rows of `conv_id`, `turn`, `role` and `text`) into prefix trees.

    Returns one row per tree, with `input_ids`, `position_ids` and a `loss_mask` that selects the
    texts of `loss_role`. Each element of `turns` has a token range, its causal attention intervals
    (`attends`), and the number of conversations that share it (`n_conversations`), which can be
    used as a loss weight. `conversations` holds the index of each conversation's last turn.

    A tree is emitted before it would exceed `max_tokens` or `max_conversations`, and at the end of
    a partition; the next tree repeats the shared turns. Conversations are never split, so one
    longer than `max_tokens` produces an oversized tree and must fit in a task's memory.

    Each input row is a turn; rows are not deduplicated. Turns are ordered by `turn` (nulls last),
    then by role and text. Null roles and texts are treated as empty strings, and rows with a null
    `conv_id` form a single conversation.
    """
    encoder = CachingEncoder(tokenizer)
    escape = _make_escaper(tokenizer)
    schema = arrow_schema(TREE_SCHEMA)

    def tokenize_turns(turns: pa.StructArray) -> list[_Turn]:
        roles = turns.field("role").to_pylist()
        texts = turns.field("text").to_pylist()
        parts = [
            part
            for role, text in zip(roles, texts)
            for part in (ROLE_START + escape(role) + ROLE_END, escape(text), TURN_END)
        ]
        ids, offsets = encoder.encode(pa.array(parts, pa.large_string()))
        starts, stops = offsets[:-1:3], offsets[3::3]
        text_starts = offsets[1::3] - starts
        text_stops = offsets[2::3] - starts
        return [
            _Turn(
                ids[start:stop].tobytes(),
                text_start,
                text_stop if role == loss_role else text_start,
            )
            for role, start, stop, text_start, text_stop in zip(
                roles, starts, stops, text_starts, text_stops
            )
        ]

    def can_add_conversation(tree: _PrefixTree, turns: list[_Turn]) -> bool:
        n_shared = tree.n_shared(turns)
        n_new_tokens = sum(turn.n_tokens for turn in turns[n_shared:])
        fits_token_limit = (
            not n_new_tokens or tree.n_tokens + n_new_tokens <= max_tokens
        )
        return (
            n_shared > 0
            and fits_token_limit
            and len(tree.conversations) < max_conversations
        )

    def build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _PrefixTree()
        for batch in slice_batches(batches, "turns", _TURNS_PER_SLICE):
            turns = tokenize_turns(batch["turns"].flatten())
            offsets = batch["turns"].offsets.to_numpy()
            completed_trees = []
            for conv_id, (start, stop) in zip(
                batch["conv_id"], pairwise(offsets - offsets[0])
            ):
                if tree.conversations and not can_add_conversation(
                    tree, turns[start:stop]
                ):
                    completed_trees.append(tree.row())
                    tree = _PrefixTree()
                tree.add(conv_id.as_py(), turns[start:stop])
            yield pa.RecordBatch.from_pylist(completed_trees, schema)
        if tree.conversations:
            yield pa.RecordBatch.from_pylist([tree.row()], schema)

    return _sort_depth_first(turns_df).mapInArrow(build_trees, TREE_SCHEMA)


def _parse_turns(formatted_col: str) -> Column:
    def parse_turn(turn: Column) -> Column:
        role = F.replace(F.substring_index(turn, ROLE_END, 1), F.lit(ROLE_START))
        text = F.substring_index(turn, ROLE_END, -1)
        return F.struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    return F.transform(
        F.filter(F.split(formatted_col, TURN_END), lambda turn: turn != ""), parse_turn
    )


def decode_conversations(trees_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each conversation as the model sees it, using its last turn's attention intervals.

    Returns `conv_id`, the `formatted` text, its parsed `turns` (`role` and `text`), and the
    unescaped `loss_text` selected by the loss mask. The tokenizer must be lossless.
    """
    schema = arrow_schema(_DECODED_SCHEMA)

    def decode_tree(tree: pa.StructScalar) -> Iterator[dict]:
        ids = tree["input_ids"].values.to_numpy()
        loss_mask = tree["loss_mask"].values.to_numpy(zero_copy_only=False)
        for conversation in tree["conversations"].as_py():
            attends = tree["turns"][conversation["last_turn"]]["attends"].as_py()
            indices = np.concatenate(
                [np.arange(span["start"], span["stop"]) for span in attends]
            )
            yield {
                "conv_id": conversation["conv_id"],
                "formatted": tokenizer.decode(
                    ids[indices].tolist(), skip_special_tokens=False
                ),
                "loss_text": tokenizer.decode(
                    ids[indices[loss_mask[indices]]].tolist()
                ),
            }

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for t in batch.to_struct_array()
            for row in decode_tree(t)
        )
        while batch_rows := list(islice(rows, _DECODE_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    decoded_df = trees_df.drop("position_ids").mapInArrow(
        decode_batches, _DECODED_SCHEMA
    )
    return decoded_df.withColumns(
        {"turns": _parse_turns("formatted"), "loss_text": _unescape("loss_text")}
    )
