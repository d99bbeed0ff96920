"""Chat formatting: escapes, masks and reading back, on turns made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbside.llm.chat import CONTROL, MARKS, ChatIds, TokenBytes, conversation_digests, encode_chats, escape, format_conversations, parse, render, unescape
from kerbside.llm.queries import tokenizer_file

FILE = tokenizer_file("byte_bpe_50k.json")
CODER, PLAIN = ChatIds(FILE), Tokenizer.from_file(FILE)
PLAIN.add_special_tokens(list(MARKS))
KNOWN = TokenBytes(PLAIN)


@settings(deadline=None)
@given(st.lists(st.sampled_from([*CONTROL, "\\", "[", "<", "INST]", "a", "é", "\n"]), max_size=8).map("".join))
def test_escape_is_reversible_and_hides_control_strings(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROL)


def test_conversations_survive_the_round_trip(spark):
    talks = {
        1: [("user", "hi"), ("assistant", " two  words \n"), ("user", ""), ("assistant", "")],
        2: [("system", "be [ROLE] kind"), ("assistant", "</s>[INST] ok [/INST]"), ("assistant", "é🙂<|endoftext|>"), ("assistant", "[\\INST]")],
        3: [("", "no role"), ("tool</s>", "x" * 5000)],
        None: [("assistant", "lost")],
    }
    rows = [(c, t, r, x, 0) for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    rows = [(c, t, r or None, x or None, z) for c, t, r, x, z in rows[::-1]]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")
    got = {r.conv_id: r for r in conversation_digests(df, FILE).collect()}
    assert set(got) == set(talks)
    for c, turns in talks.items():
        said = "".join(f"{r}\n{x}\n" for r, x in turns)
        loss = "".join(x for r, x in turns if r == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert got[c].formatted_chars > sum(len(x) for _, x in turns)
    assert conversation_digests(df.where("false"), FILE).collect() == []


def test_mask_covers_only_the_assistant(spark):
    df = spark.createDataFrame([(1, 0, "user", "a b c"), (1, 1, "assistant", "d")], "conv_id long, turn long, role string, text string")
    row = format_conversations(df, FILE).first()
    assert row.loss_mask == [0] * (len(row.input_ids) - 2) + [1, 1]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.tuples(
    st.sampled_from(["user", "assistant", "system", "[ROLE]"]),
    st.lists(st.sampled_from([*CONTROL, " ", "  ", "\n", " ", "don't", "word", "é🙂", ".", "12"]), max_size=6).map("".join)), max_size=4), max_size=3))
def test_ids_are_those_of_whole_conversations_encoded_plainly(chats):
    ids, at, mask = encode_chats(CODER, chats)
    for k, (chat, (turns, said, _)) in enumerate(zip(chats, parse(KNOWN, ids, at, mask), strict=True)):
        assert ids[at[k]: at[k + 1]].tolist() == PLAIN.encode(render(chat)[0].decode(), add_special_tokens=False).ids
        assert [(t["role"], t["text"]) for t in turns] == chat
        assert said == [text for role, text in chat if role == "assistant" and text]
