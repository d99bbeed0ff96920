"""Chats as token ids with a mask over what the assistant says."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbside.llm.packing import SpacedWordIds
from kerbside.llm.words import Words, byte_set, text_bytes

#: A user's turn stands between the first two marks and the assistant's ends with the third;
#: any other turn is its role between the next two, its text, and the last.
USER, USER_END, ASSISTANT_END, ROLE, ROLE_END, OTHER_END = MARKS = ("[INST]", "[/INST]", "</s>", "[ROLE]", "[/ROLE]", "[END]")
#: Strings that mean something to the template, the tokenizer or common chat formats.
CONTROL = (*MARKS, "<s>", "<|endoftext|>")
_ESCAPE = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_UNESCAPE = re.compile("|".join(rf"{re.escape(c[0])}\\(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_MARK, _MARK_STARTS = re.compile("|".join(map(re.escape, MARKS)).encode()), byte_set("".join(m[0] for m in MARKS).encode())


def escape(text: str) -> str:
    r"""Put a backslash after the first character of every control string, as ``[\INST]``.

    One that already has backslashes there gets one more, so :func:`unescape` gives the text back.
    """
    return _ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _UNESCAPE.sub(lambda m: m[0][0], text)


def render(turns: list[tuple[str, str]]) -> tuple[bytes, list[tuple[int, int]]]:
    """The conversation of ``(role, text)`` turns as one UTF-8 text, and the spans of the assistant's."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        text = escape(text)
        if role == "user":
            part = USER + text + USER_END
        elif role == "assistant":
            part = text + ASSISTANT_END
        else:
            part = ROLE + escape(role) + ROLE_END + text + OTHER_END
        parts.append(part.encode())
        if role == "assistant":
            spans.append((at, at + len(parts[-1])))
        at += len(parts[-1])
    return b"".join(parts), spans


class TokenBytes:
    """The bytes that every id of a byte-level tokenizer stands for, and the ids of the template's marks."""

    def __init__(self, tokenizer: Tokenizer):
        added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
        # Vocabularies write each byte as one character: itself if it can be seen, or else the next from 256 on.
        seen = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
        letters = {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*seen}))}
        vocabulary = tokenizer.get_vocab()
        parts = [b""] * (max(vocabulary.values()) + 1)
        for name, i in vocabulary.items():
            parts[i] = added[i] if i in added else bytes(letters[c] for c in name)
        self.bytes, self.lengths = pa.array(parts, pa.large_binary()), np.array([len(p) for p in parts])
        self.marks = {tokenizer.token_to_id(m): m for m in MARKS}
        self.is_mark = np.zeros(len(parts), bool)
        self.is_mark[list(self.marks)] = True


class ChatIds(SpacedWordIds):
    """Token ids of rendered conversations. The template's marks are tokens of their own."""

    remembered = 500_000

    def __init__(self, path: str):
        super().__init__(path, 0)
        self.tokenizer.add_special_tokens(list(MARKS))
        self.lengths = TokenBytes(self.tokenizer).lengths

    def split(self, texts: pa.Array) -> Words:
        """The words of the texts, cut around the marks as well."""
        words, (data, at) = super().split(texts), text_bytes(texts)
        whole, cuts = data.tobytes(), []
        for start in np.flatnonzero(_MARK_STARTS[data]).tolist():
            if mark := _MARK.match(whole, start):
                cuts += mark.span()
        starts = np.union1d(words.starts, np.array([c for c in cuts if c < len(data)], np.int64))
        return Words(data, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, at))


@cache
def _chat_ids(path: str) -> ChatIds:
    return ChatIds(path)


@cache
def _token_bytes(path: str) -> TokenBytes:
    """Reading needs no tokenizer, so none stays in memory."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens(list(MARKS))
    return TokenBytes(tokenizer)


def encode_chats(coder: ChatIds, chats: list[list[tuple[str, str]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of all conversations, where each one's begin (one more at the end), and the loss mask.

    Tokens and spans are both in order, so a binary search finds each span's first and last token.
    """
    made = [render(turns) for turns in chats]
    ids, counts = coder.encode(pa.array([text for text, _ in made], pa.binary()).cast(pa.string()))
    ids = np.delete(ids, np.cumsum(counts) - 1)  # conversations need no further end
    at = np.concatenate([[0], np.cumsum(counts - 1)])
    ends = np.cumsum(coder.lengths[ids])
    before = np.cumsum([0, *(len(text) for text, _ in made)])
    spans = np.array([(b + start, b + end) for b, (_, own) in zip(before.tolist(), made) for start, end in own], np.int64).reshape(-1, 2)
    change = np.zeros(len(ids) + 1, np.int8)
    np.add.at(change, np.searchsorted(ends, spans[:, 0], "right"), 1)
    np.add.at(change, np.searchsorted(ends, spans[:, 1], "right"), -1)
    return ids, at, np.cumsum(change[:-1], dtype=np.int8)


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """``(conv_id, input_ids, loss_mask)`` for each conversation of ``turns(conv_id, turn, role, text)``.

    :param tokenizer: path of a byte-level tokenizer file that every executor can read.

    A conversation is rendered whole and encoded once. The template's marks become tokens of
    their own, so no token crosses from a mark into a text. The mask is 1 on the assistant's
    texts and on the mark that ends each, which the model has to learn as well.

    Turns go by ``turn``, nulls first, then by role and text, so repeated rows have a fixed
    place. A null role or text counts as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are left out. An empty table gives no rows.
    """
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in batches:
            for first in range(0, len(large), 256):
                batch = large.slice(first, 256)
                chats = [[(t["role"], t["text"]) for t in ts] for ts in batch["turns"].to_pylist()]
                ids, at, mask = encode_chats(_chat_ids(tokenizer), chats)
                lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x)) for x in (ids, mask)]
                yield pa.RecordBatch.from_arrays([batch["conv_id"], *lists], ["conv_id", "input_ids", "loss_mask"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(encode, f"conv_id {kind}, input_ids array<int>, loss_mask array<tinyint>")


def parse(known: TokenBytes, ids: np.ndarray, at: np.ndarray, mask: np.ndarray) -> Iterator[tuple[list[dict], list[str], int]]:
    """For each encoded conversation its turns, the texts under its mask, and its length rendered.

    ``at`` holds where each conversation's ids begin, and where the last one's end. The mask also
    covers the mark that ends each assistant turn. Marks are not text, so they are left out.
    """
    found = known.bytes.take(pa.array(ids))
    data, place = memoryview(found.buffers()[2] or b""), np.concatenate([[0], np.cumsum(known.lengths[ids])])
    text = lambda a, b: str(data[place[a]: place[b]], "utf-8")
    is_mark = known.is_mark[ids]
    cuts = np.flatnonzero(is_mark)
    # Runs of masked tokens between marks; none crosses from one conversation into the next.
    said = np.concatenate([[False], (mask == 1) & ~is_mark, [False]])
    starts, ends = np.flatnonzero(said[1:] & ~said[:-1]), np.flatnonzero(said[:-1] & ~said[1:])
    cut_at, run_at = np.searchsorted(cuts, at), np.searchsorted(starts, at)
    for k, begin in enumerate(at[:-1].tolist()):
        turns, role, chars = [], "", 0
        for cut in cuts[cut_at[k]: cut_at[k + 1]].tolist():
            mark, before = known.marks[int(ids[cut])], text(begin, cut)
            chars, begin = chars + len(before) + len(mark), cut + 1
            if mark == ROLE_END:
                role = unescape(before)
            elif mark in (USER_END, ASSISTANT_END, OTHER_END):
                turns.append({"role": {USER_END: "user", ASSISTANT_END: "assistant"}.get(mark, role), "text": unescape(before)})
        runs = slice(run_at[k], run_at[k + 1])
        yield turns, [unescape(text(a, b)) for a, b in zip(starts[runs], ends[runs])], chars


def read_conversations(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What :func:`format_conversations` wrote, as text again: ``(conv_id, turns, loss_texts, formatted_chars)``.

    ``loss_texts`` holds the decoded texts under the mask, split at the template's marks; empty ones are left out.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            ids, at = batch["input_ids"].flatten().to_numpy(), batch["input_ids"].offsets.to_numpy()
            read = list(parse(_token_bytes(tokenizer), ids, at - at[0], batch["loss_mask"].flatten().to_numpy()))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array([x[0] for x in read], kind),
                 pa.array([x[1] for x in read], pa.list_(pa.string())), pa.array([x[2] for x in read], pa.int64())],
                ["conv_id", "turns", "loss_texts", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        decode, f"conv_id {kind}, turns array<struct<role:string,text:string>>, loss_texts array<string>, formatted_chars long")


def conversation_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Format every conversation, read it back, and give the sizes and hashes of what was read."""
    read = read_conversations(format_conversations(turns, tokenizer), tokenizer)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
