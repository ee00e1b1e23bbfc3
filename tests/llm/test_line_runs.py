from storeledger.llm.line_runs import remove_repeated_runs


def expected(rows, min_words):
    """Every run of lines with enough words, looked up among all earlier runs."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = (text or "").split("\n")
        drop = set()
        for i in range(len(lines)):
            words = 0
            for j in range(i, len(lines)):
                words += len(lines[j].split())
                if words >= min_words:
                    run = tuple(lines[i:j + 1])
                    if run in seen:
                        drop.update(range(i, j + 1))
                    seen.add(run)
        out[doc_id] = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in drop)
    return out


def test_later_copies_of_runs_go_and_all_else_stays(spark):
    block = "one two three\nfour five\n\nsix seven eight nine\nten"
    rows = [
        (1, f"start here\n{block}\nend of the first"),
        (2, f"{block}\n{block}"),
        (3, "four five\nsix"),
        (4, f"new words come first\n{block}\nfour five"),
        (5, None), (6, ""), (7, "\n\n\n"), (None, block),
        (8, "a b c d e f g h i j k l"), (9, "a b c d e f g h i j k l"), (10, "a b c d e f g h i j k l\nz"),
        (11, "\n".join(["x y"] * 40)), (12, "\n".join(["x y"] * 9 + ["q"])),
    ]
    docs = spark.createDataFrame([(*r, "web", 7) for r in rows], "doc_id long, text string, spans string, removed_runs int")
    found = {r["doc_id"]: r["text"] for r in remove_repeated_runs(docs, 6).collect()}
    assert found == expected(rows, 6)
    assert found[3] == "four five\nsix"


def test_short_lines_at_the_end_of_a_repeated_run_go_too(spark):
    first = "a b c d e f g h i j k l\nm n\n\no"
    rows = [(1, f"{first}\nonly here"), (2, first), (3, f"p q\n{first}\nm n"), (4, "m n\n\no")]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == expected(rows, 10) == {1: rows[0][1], 2: "", 3: "p q\nm n", 4: "m n\n\no"}


def test_no_rows_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_runs(spark.createDataFrame([], schema)).count() == 0
    twice = [(1, "a b c d e\nf g h i j k")] * 2
    assert [r["text"] for r in remove_repeated_runs(spark.createDataFrame(twice, schema), 3).collect()] == [twice[0][1]] * 2
