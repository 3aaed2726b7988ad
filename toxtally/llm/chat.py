"""Chat formatting at token level.

Every turn becomes ``<|im_start|>role``, a line break, the text,
``<|im_end|>`` and a line break.  The parts are encoded separately and the two
control marks are spliced in as reserved ids just above the vocabulary, so no
text can produce them.  The loss mask comes from prefix sums over the part
lengths.  Control strings inside a text get a backslash after ``<|`` (and those
that have some get one more), which reading back removes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from toxtally.llm import arrays

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

# Bytes of text encoded, and tokens decoded, in one call: the tokenizer keeps
# over a hundred bytes for each token until the call ends.
ENCODED_AT_ONCE = 1 << 19
DECODED_AT_ONCE = 1 << 18

_ESCAPABLE = re.compile(r"<\|(\\*)(?=(?:im_start|im_end|endoftext)\|>)")
_ESCAPED = re.compile(r"<\|\\(\\*)(?=(?:im_start|im_end|endoftext)\|>)")


def escape(text: str) -> str:
    return _ESCAPABLE.sub(r"<|\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<|\1", text)


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # control strings of the vocabulary are ordinary text
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def format_turns(conversations: DataFrame, tokenizer_file: str, text: str = "text", role: str = "role") -> DataFrame:
    """Add ``ids`` (token ids) and ``loss`` (0 or 1 for each id) to every turn.

    The ids of a conversation are those of its turns in order.  Loss falls on
    the texts of the assistant.  A null text or role counts as empty; line
    breaks and backslashes in a role are escaped.  Repeated rows are all
    formatted; columns named like the new ones are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()  # shipped with the job: executors need no such file
    kept = [c for c in conversations.columns if c not in ("ids", "loss")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        start = tokenizer.get_vocab_size()
        encode = lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        line_break = encode(["\n"])[0]
        for batch in arrays.slices(batches, text, ENCODED_AT_ONCE):
            roles = [r or "" for r in batch.column(role).to_pylist()]
            heads = encode([r.replace("\\", "\\\\").replace("\n", "\\n") + "\n" for r in roles])
            bodies = encode([escape(t or "") for t in batch.column(text).to_pylist()])
            ids, lengths, trained = [], [], []
            for r, head, body in zip(roles, heads, bodies):
                ids += [start, *head, *body, start + 1, *line_break]
                lengths += [1 + len(head), len(body), 1 + len(line_break)]
                trained += [0, int(r == TRAINED_ROLE), 0]
            steps = np.zeros(len(ids) + 1, np.int8)  # +1 where loss begins, -1 where it ends
            ends = np.cumsum(lengths)
            np.add.at(steps, ends - lengths, trained)
            np.subtract.at(steps, ends, trained)
            counts = ends[2::3] - np.concatenate([[0], ends[2::3][:-1]])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in kept),
                    arrays.list_array(counts, np.array(ids, np.int32)),
                    arrays.list_array(counts, np.cumsum(steps[:-1], dtype=np.int8)),
                ],
                [*kept, "ids", "loss"],
            )

    types = "".join(f"`{c}` {conversations.schema[c].dataType.simpleString()}, " for c in kept)
    return conversations.select(*kept).mapInArrow(read, f"{types}ids array<int>, loss array<tinyint>")


def read_turns(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``ids`` and ``loss`` by what they say.

    Adds ``said_role`` and ``said_text`` (unescaped), ``loss_text`` (the text
    under the loss mask, unescaped) and ``formatted_chars`` (length of the
    formatted turn, control marks included).
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    new = ("said_role", "said_text", "loss_text", "formatted_chars")
    kept = [c for c in formatted.columns if c not in ("ids", "loss", *new)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        start = tokenizer.get_vocab_size()
        decode = lambda many: tokenizer.decode_batch(many, skip_special_tokens=False)
        for batch in (part for whole in batches for part in arrays.id_slices(whole, DECODED_AT_ONCE)):
            inner, after, trained = [], [], []
            for ids, loss in zip(batch.column("ids"), batch.column("loss")):
                ids, loss = ids.values.to_numpy(), loss.values.to_numpy()
                end = int(np.flatnonzero(ids == start + 1)[0])
                inner.append(ids[1:end].tolist())
                after.append(ids[end + 1 :].tolist())
                trained.append(ids[loss == 1].tolist())
            turns, tails = decode(inner), decode(after)
            said = [t.split("\n", 1) for t in turns]
            plain_role = lambda r: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], r)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in kept),
                    pa.array([plain_role(r) for r, _ in said], pa.string()),
                    pa.array([unescape(t) for _, t in said], pa.string()),
                    pa.array([unescape(t) for t in decode(trained)], pa.string()),
                    pa.array([len(START) + len(t) + len(END) + len(a) for t, a in zip(turns, tails)], pa.int64()),
                ],
                [*kept, *new],
            )

    types = "".join(f"`{c}` {formatted.schema[c].dataType.simpleString()}, " for c in kept)
    return formatted.mapInArrow(
        read, f"{types}said_role string, said_text string, loss_text string, formatted_chars bigint"
    )


def conversation_digests(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """One row per conversation: counts and digests of what its turns say, in order.

    A digest depends on all text before it, so the turns of a conversation are
    read in order by one task, which holds one batch of them at a time.  Turns
    of equal number are ordered by role and text.  Rows without a conversation
    id form one conversation.
    """
    columns = [conversation, turn, "said_role", "said_text", "loss_text", "formatted_chars"]
    ordered = turns.select(*columns).repartition(conversation).sortWithinPartitions(*columns[:4])
    schema = (
        f"`{conversation}` {turns.schema[conversation].dataType.simpleString()}, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for key, _, role, text, trained, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or key != current:
                    if state:
                        done.append(_closed(current, state))
                    current, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += chars
            if done:
                yield _batch(done)
        if state:
            yield _batch([_closed(current, state)])

    def _closed(key, state) -> tuple:
        return key, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    names = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return ordered.mapInArrow(read, schema)
