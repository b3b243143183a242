from tidemark.llm.preference_format import format_preferences

TURNS = "pair_id long, side string, turn int, role string, text string, shared_turns int"

# Made-up chat turns for these tests.
HELLO = ("user", "hello")


def formatted(spark, pairs):
    rows = [(pair, side, n, role, text, 0) for pair, sides in pairs for side, turns in zip(("chosen", "rejected"), sides, strict=True) for n, (role, text) in enumerate(turns)]
    return {r["pair_id"]: r for r in format_preferences(spark.createDataFrame(rows, TURNS)).collect()}


def expected(chosen, rejected):
    """The definition, word for word, on plain lists."""
    chosen, rejected = ([(r or "user", t or "") for r, t in side] for side in (chosen, rejected))
    n = 0
    while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
        n += 1
    spans = lambda turns: [s for r, t in turns for s in ((f"<|{r}|>\n", False), (f"{t}<|end|>\n", r == "assistant"))]
    return n, "".join(t for t, _ in spans(chosen[:n])), spans(chosen[n:]), spans(rejected[n:])


def test_prompt_and_completions(spark):
    cases = [
        ([HELLO, ("assistant", "hi there")], [HELLO, ("assistant", "go away")]),
        ([HELLO], [HELLO]),
        ([HELLO, ("assistant", "hi")], [HELLO]),
        ([HELLO], [HELLO, ("assistant", "hi")]),
        ([HELLO], []),
        ([], [HELLO]),
        ([("user", None), (None, "x"), ("assistant", None)], [("user", ""), ("user", "x"), ("assistant", "y")]),
        ([("system", "be brief"), HELLO, ("assistant", "a"), ("user", "b"), ("assistant", "c")], [("system", "be brief"), HELLO, ("assistant", "A"), ("user", "b"), ("assistant", "c")]),
        ([HELLO, HELLO], [HELLO, HELLO, HELLO]),
        ([("assistant", "long " * 100_000)], [("assistant", "long " * 99_999)]),
    ]
    found = formatted(spark, enumerate(cases))
    for i, case in enumerate(cases):
        if case != ([], []):
            r = found[i]
            assert (r["shared_turns"], r["prompt"], [tuple(s) for s in r["chosen"]], [tuple(s) for s in r["rejected"]]) == expected(*case), i


def test_no_pairs_and_no_pair_id(spark):
    assert formatted(spark, []) == {}
    assert formatted(spark, [(None, ([HELLO], [HELLO]))])[None]["shared_turns"] == 1
