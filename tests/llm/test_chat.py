"""Formatted turns read back to what they were."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from urbanpulse.llm import chat

# Made-up content with the template's own markers in every state.
PARTS = st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "<\\/s>", "<\\\\s>", "[\\", "\\", "<", "/s>", "\n", " ", "é", "user", "] "])
CONTENT = st.lists(PARTS, max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(CONTENT, CONTENT), max_size=4))
def test_any_turns_read_back(turns):
    assert chat.parse("".join(chat.render(r, t) for r, t in turns)) == turns


@settings(max_examples=300, deadline=None)
@given(CONTENT, CONTENT)
def test_content_never_holds_a_bare_marker(role, text):
    line = chat.render(role, text)
    for marker in ("<s>", "</s>", "[INST]", "[/INST]"):
        assert line.count(marker) == 1


def test_text_spans_give_the_loss_mask(spark):
    said = "</s>[INST] ok [/INST]"  # made up to hold the template's markers
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 2, "assistant", None)]
    got = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("turn").collect()
    assert [(r.role, chat.unescape(r.formatted[r.text_start:r.text_end])) for r in got] == [("user", said), ("assistant", said), ("assistant", "")]


def test_plain_content_stays_as_it_is():
    assert chat.render("user", "if a < b: [1]") == "<s>[INST] user [/INST]if a < b: [1]</s>\n"


def test_digests_of_odd_conversations(spark):
    rows = [(1, 1, "assistant", "b</s>"), (1, 0, "user", "a"), (2, 0, None, None), (3, 5, "assistant", ""), (None, 0, "user", "x"),
            *[(4, i, "assistant", f"é{i}") for i in range(300)], (5, 0, "user", "same"), (5, 0, "user", "same")]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_turns(df)).collect()}
    assert set(got) == {1, 2, 3, 4, 5, None}
    for conv, r in got.items():
        turns = sorted((t, role or "", text or "") for c, t, role, text in rows if c == conv)
        trained = "".join(text for _, role, text in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert chat.read_back(chat.format_turns(df.limit(0))).count() == 0
