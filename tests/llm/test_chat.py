"""Preference formatting on made-up chat turns."""

from stockwise.llm.chat import format_preferences

TURNS = "array<struct<role:string,text:string>>"


def test_shared_turns_are_rendered_once_and_only_answers_are_trained(spark):
    ask, good, bad = ("user", "Hi <|end|>"), ("assistant", "Yes."), ("assistant", "No")
    pairs = [(1, [ask, good], [ask, bad]), (2, [ask, good], [ask]), (3, [ask], [ask]), (4, None, [bad]), (5, [("user", None)], [])]
    frame = spark.createDataFrame(pairs, f"prompt int, chosen {TURNS}, rejected {TURNS}").withColumnRenamed("prompt", "id")
    got = {r.id: r for r in format_preferences(frame).collect()}
    assert got[1].prompt == "<|user|>\nHi <||end|><|end|>\n" and got[1].prompt_turns == 1
    said = lambda text, spans: [text[s.start : s.start + s.length] for s in spans]
    assert said(got[1].chosen_text, got[1].chosen_spans) == ["Yes.<|end|>"]
    assert said(got[1].rejected_text, got[1].rejected_spans) == ["No<|end|>"]
    assert (got[2].rejected_text, got[3].chosen_text, got[4].prompt, got[5].prompt_turns) == ("", "", "", 0)
