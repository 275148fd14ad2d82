"""Token counts against the tokenizer itself, and tool calls on hand-made chats."""

import json
import os

import pytest
from tokenizers import Tokenizer

from eventlens.llm.token_counts import balanced, token_count
from eventlens.llm.tool_calls import link_tool_calls

CALLS = "conv_id long, call_id string, turn long, tool string, arguments string, input_from string"
RESULTS = "conv_id long, call_id string, turn long, content string"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer definition")
def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's a test, isn't it?  2024!", "", None, "<|endoftext|> a<|startoftext|>b", "Straße é é\x1cx y",
             "word " * 5000, "日本語 テキスト\n\nΑΣ ΑΣ."]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.n for r in rows.select("i", token_count(spark, rows["text"], path).alias("n")).collect()}
    plain = Tokenizer.from_file(path)
    assert got == {i: len(plain.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}


def test_groups_are_balanced_by_bytes():
    words = [b"a" * n for n in (5, 5, 50, 1, 9, 3)]
    assert list(balanced(words, 10)) == [words[:2], [words[2]], words[3:5], [words[5]]]


def test_tool_calls_are_linked_checked_and_ordered(spark):
    # Made-up chats.
    calls = spark.createDataFrame([
        (1, "b", 1, "add", '{"y": 2, "x": 1}', "a"), (1, "a", 3, "add", '{"x": "one"}', None),
        (1, "c", 2, "add", "not json", "b"), (2, "p", 1, "add", '{"x": 1.5, "y": 2, "z": 0}', "q"),
        (2, "q", 2, "none", "{}", "p"), (None, None, 1, "add", '{"x": 1, "y": 1}', "gone"),
        (1, "b", 1, "add", '{"y": 2, "x": 1}', "a")], CALLS)
    results = spark.createDataFrame([(1, "a", 4, "1"), (1, "b", 5, "3"), (1, "b", 9, "late"), (3, "z", 1, "lost"),
                                     (1, "c", 6, None)], RESULTS)
    parameters = spark.createDataFrame([("add", "x", "number", True), ("add", "y", "integer", True)],
                                       "tool string, parameter string, type string, required boolean")
    got = link_tool_calls(calls, results, parameters).collect()
    by = {r.call_id: r for r in got}
    assert len(got) == 7
    assert [by[c].position for c in "abc"] == [0, 1, 2]
    assert by["a"].problems == ["missing y", "wrong type of x"]
    assert by["b"].message == '{"arguments":{"x":1,"y":2},"id":"b","result":"3","tool":"add"}' and by["b"].problems == []
    assert by["c"].problems == ["arguments are not a JSON object"] and json.loads(by["c"].message)["arguments"] == "not json"
    assert by["p"].problems == ["undeclared z", "circular input", "no result"]
    assert by["q"].problems == ["unknown tool", "circular input", "no result"]
    assert by["z"].problems == ["no call"] and not by["z"].linked
    assert by[None].problems == ["no result"]
    assert link_tool_calls(calls.limit(0), results.limit(0), parameters).count() == 0


def test_a_long_conversation_is_ordered_across_tasks(spark):
    # Made-up chats: one of 4,000 calls in reverse chains of ten, and a few short ones.
    calls = [(7, f"c{i}", 4000 - i, "t", "{}", f"c{i + 1}" if i % 10 < 9 else None) for i in range(4000)]
    calls += [(c, "only", 1, "t", "{}", None) for c in range(5)]
    got = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS), spark.createDataFrame(
        [], "tool string, parameter string, type string, required boolean")).collect()
    assert [r.position for r in got if r.conv_id != 7] == [0] * 5
    wanted = sorted(calls[:4000], key=lambda c: (9 - int(c[1][1:]) % 10, c[2]))
    assert [r.call_id for r in sorted((r for r in got if r.conv_id == 7), key=lambda r: r.position)] == [c[1] for c in wanted]
    assert sorted(r.position for r in got if r.conv_id == 7) == list(range(4000))
