import random

from gridlake.llm.line_dedup import drop_repeated_lines


def _brute_force(rows, run):
    """Delete each line that lies in a run of lines that occurs earlier."""
    texts = {i: t.split("\n") for i, t in rows if t is not None}
    first = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - run + 1):
            first.setdefault(tuple(texts[i][at : at + run]), (i, at))
    out = {}
    for i, lines in texts.items():
        gone = set()
        for at in range(len(lines) - run + 1):
            if first[tuple(lines[at : at + run])] != (i, at):
                gone.update(range(at, at + run))
        out[i] = "\n".join(line for at, line in enumerate(lines) if at not in gone)
    return out


def test_equals_brute_force(spark):
    draw = random.Random(4)
    line = lambda: " ".join(draw.choice("abcdefghijkl") * 3 for _ in range(6))
    passages = [[line() for _ in range(draw.randint(3, 9))] for _ in range(5)]
    rows = [(0, None), (1, ""), (2, "one line")]
    for i in range(3, 80):
        lines = [line() for _ in range(draw.randint(0, 12))]
        for passage in draw.sample(passages, draw.randint(0, 2)):
            lines += passage + [line() for _ in range(draw.randint(1, 4))]
        rows.append((i, "\n".join(lines)))
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lines string")
    found = {r.doc_id: r.text for r in drop_repeated_lines(table).collect()}
    assert found == {0: None, **_brute_force(rows, 3)}
    assert drop_repeated_lines(table.limit(0)).count() == 0


def test_repeated_run_in_one_text(spark):
    table = spark.createDataFrame([(1, "a\nb\nc\nx\na\nb \nc\nd"), (1, "a\nb")], "doc_id long, text string")
    assert sorted(r.text for r in drop_repeated_lines(table).collect()) == ["a\nb", "a\nb\nc\nx\nd"]


def test_common_lines_between_passages(spark):
    """Passages whose lines are each followed by an empty line or one that all texts hold."""
    draw = random.Random(7)
    line = lambda: " ".join(draw.choice("abcdefghijkl") * 3 for _ in range(6))
    passages = [[line() for _ in range(4)] for _ in range(12)]
    rows = []
    for i in range(60):
        lines = [line(), *draw.choice(passages), line(), *draw.choice(passages)]
        rows.append((i, "".join(f"{x}\n{draw.choice(['', 'Read more'])}\n" for x in lines)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(table).collect()} == _brute_force(rows, 3)


def test_long_passage_on_few_lines(spark):
    passage = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    one, short, halves = passage("a", 50), passage("b", 49), f"{passage('c', 30)}\n{passage('d', 20)}"
    texts = [one, short, halves, f"x\n{one} ", f"{short}\ny", f"{halves}\nz", short, one]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in drop_repeated_lines(table).orderBy("doc_id").collect()]
    assert found == [one, short, halves, "x", f"{short}\ny", "z", short, ""]


def test_brackets_and_gaps_stay_in_unrelated_texts(spark):
    code = lambda name: f"def {name} {{\n  if {name}1 {{\n    run {name}2\n  }}\n }}\n}}"
    prose = lambda name: f"First {name}.\n\n\n\nSecond {name}.\n---\n---\n---\nThird {name}."
    texts = [code("a"), code("b"), prose("c"), prose("d")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in drop_repeated_lines(table).orderBy("doc_id").collect()] == texts


def test_gaps_inside_a_repeated_passage_go_with_it(spark):
    passage = "One line here.\n\n\n\nAnother line there."
    table = spark.createDataFrame([(1, passage), (2, f"{passage}\nNew.")], "doc_id long, text string")
    assert [r.text for r in drop_repeated_lines(table).orderBy("doc_id").collect()] == [passage, "New."]
