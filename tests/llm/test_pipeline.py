from corpus_pipeline import drop_near_duplicates, drop_repeated_passages


def test_only_the_copies_are_dropped(spark):
    text, other, third = (" ".join(f"{a}{k}" for k in range(60)) for a in "xyz")
    rows = [(1, text), (2, text + " end"), (2, other), (None, text), (None, third), (None, third), (3, None)]
    found = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, text), (2, other), (None, third), (3, None)], key=str)


def test_replacement_characters_of_the_text_stay(spark):
    # Made-up texts; é and è begin with the same byte, so the repeat ends inside of a character.
    passage = " ".join(f"word{k}" for k in range(60))
    rows = [(1, passage + "é", 0), (2, "a \ufffd b " + passage + "è c \ufffd", 0)]
    found = drop_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "")
    assert {r.doc_id: r.text for r in found.collect()}[2].split() == ["a", "\ufffd", "b", "c", "\ufffd"]
