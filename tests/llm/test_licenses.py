import random

from feedlab.llm.licenses import TEMPLATES, find_licenses, telling_words, template_bigrams


def test_notices_in_lines_and_whole_texts(spark):
    rows = [
        (1, "Some text.\nReleased under the  MIT license!\nMore text.", "x"), (2, "ALL RIGHTS RESERVED", "x"), (2, "ALL RIGHTS RESERVED", "x"),
        (3, "This work is licensed under the\nGNU General Public License, version 3.", "x"), (4, None, "x"), (5, "", None), (6, "license", "x"),
        (7, "We all have rights, reserved or not, and a license to talk about them at length.", "x"), (8, "word " * 200_000 + "\nAll rights reserved.", "x"),
    ]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, line string"))
    assert found.columns == ["doc_id", "line", "license", "dice", "notice"]
    assert sorted((r.doc_id, r.line, r.license) for r in found.collect()) == [(1, 2, "MIT"), (2, 1, "Proprietary"), (2, 1, "Proprietary"), (3, 0, "GPL-3.0"), (8, 2, "Proprietary")]
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bounds_lose_no_match(spark):
    """Every line is also compared with every template, without any bound."""
    draw = random.Random(6)
    lines = []
    for _ in range(400):
        words = draw.choice(TEMPLATES)[1].split()
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = draw.choice(["", "x", "under the", "license"])
        lines.append(" ".join(words))
    expected = {}
    for i, line in enumerate(lines):
        own = template_bigrams(line)
        dice = max(2 * len(own & t) / max(1, len(own) + len(t)) for t in (template_bigrams(w) for _, w in TEMPLATES))
        if dice >= 0.8:
            expected[i] = round(dice, 9)
    found = find_licenses(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id: round(r.dice, 9) for r in found} == expected and len(telling_words(TEMPLATES, 0.8)) < len(TEMPLATES)


def test_notices_within_and_across_lines(spark):
    mit = """Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
    gpl = " * Some program.\n *\n * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.\n *\n * It comes without warranty."
    rows = [
        (1, mit), (2, gpl), (3, "Copyright (c) 2020 A. Person. All rights reserved."), (4, "All rights reserved. " * 14), (5, "A story.\n" + "All rights reserved. " * 400),
        (6, "We wrote this for you. This work is licensed under a Creative Commons Attribution 4.0 International License. Write to us."),
        (7, "Words before.\nReleased under\nthe MIT License. More\nwords."),
    ]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.license) for r in found) == [
        (1, 0, "MIT"), (2, 0, "GPL-3.0"), (3, 1, "Proprietary"), (4, 1, "Proprietary"), (5, 2, "Proprietary"), (6, 1, "CC-BY-4.0"), (7, 2, "MIT")]


def test_ties_go_to_the_first_name(spark):
    templates = [("b", "one two three"), ("a", "three four one two"), ("c", "one two three")]
    found = find_licenses(spark.createDataFrame([(1, "one two three")], "doc_id long, text string"), templates=[*templates, ("a", "One, two, three!")])
    assert [(r.license, r.dice) for r in found.collect()] == [("a", 1.0)]
