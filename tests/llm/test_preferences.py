from feedlab.llm.preferences import format_preferences

# the conversations are made up for the test
A, B, C, D = ("user", "Hi"), ("assistant", "Hello é"), ("user", "Why?"), ("assistant", "Because")
TURNS = "array<struct<role:string,text:string>>"


def test_common_turns_become_the_prompt(spark):
    pairs = [(1, [A, B, C, D], [A, B, C, ("assistant", "No")], "x"), (2, [A, B], [C, D], "x"), (3, [A, B], [A, B], "x"), (4, [A], [A, B], "x"),
             (5, None, [A, (None, None)], "x"), (6, [], None, "x"), (7, [A, B] * 500 + [D], [A, B] * 500 + [C], "x"), (3, [A, B], [A, B], "x")]
    found = format_preferences(spark.createDataFrame(pairs, f"id int, chosen {TURNS}, rejected {TURNS}, prompt string"))
    rows = sorted(found.collect(), key=lambda r: r.id)
    assert [(r.id, r.n_prompt_turns) for r in rows] == [(1, 3), (2, 0), (3, 2), (3, 2), (4, 1), (5, 0), (6, 0), (7, 1000)]
    spans = lambda text, loss: [text[s.start : s.start + s.length] for s in loss]
    assert rows[0].prompt == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello é<|im_end|>\n<|im_start|>user\nWhy?<|im_end|>\n"
    assert spans(rows[0].chosen, rows[0].chosen_loss) == ["Because<|im_end|>"] and spans(rows[0].rejected, rows[0].rejected_loss) == ["No<|im_end|>"]
    assert spans(rows[1].chosen, rows[1].chosen_loss) == ["Hello é<|im_end|>"]
    assert rows[2].chosen == rows[2].rejected == "" == rows[4].chosen and rows[6].prompt == ""
    assert rows[7].rejected_loss == [] and format_preferences(spark.createDataFrame([], f"chosen {TURNS}, rejected {TURNS}")).count() == 0
