from addrsync.llm.grade_model import grade_texts
from addrsync.llm.quality_votes import judge_quality, text_traits


def test_traits_of_small_texts(spark):
    repeated = "a b c d e f g h a b c d e f g h i"
    rows = [(1, repeated), (2, "x\n \nx\ny\nx"), (3, "a# $b |"), (4, None), (5, "one two")]
    found = {r.doc_id: r for r in text_traits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_words, found[1].n_repeat_words, found[1].word_chars) == (17, 16, 17)
    assert (found[2].n_dup_lines, found[2].n_lines) == (2, 4)
    assert found[3].n_symbols == 3 and found[4].n_words == found[4].n_repeat_words == 0


def test_prose_is_kept_and_junk_is_not(spark, prose):
    good = [(i, prose(120, i) + " the of and to") for i in range(40)]
    junk = [(100 + i, " ".join(f"###{w}$$$" for w in prose(120, i).split())) for i in range(8)]
    found = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(good + junk, "doc_id long, text string")).collect()}
    assert all(found[i] for i, _ in good) and not any(found[i] for i, _ in junk)


def test_quality_of_odd_rows(odd_docs, no_docs):
    rows = judge_quality(odd_docs).collect()
    assert len(rows) == odd_docs.count() and not any(r.kept for r in rows if r.doc_id in (1, 2, 3, 4))
    assert judge_quality(no_docs).count() == 0


def test_grades_of_held_out_texts(spark, prose):
    """Made-up ratings: texts with a rude word have grade 0, texts in capitals 1."""
    rows = []
    for i in range(1500):
        text = prose(30, i)
        rows.append((i, [text + " awfulword", text.upper(), text][i % 3], i % 3))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    graded = grade_texts(docs, docs.filter("doc_id < 1200").select("doc_id", "grade"))
    found = {r.doc_id: r.selected for r in graded.filter("doc_id >= 1200").collect()}
    assert sum(found[i] == (g == 2) for i, _, g in rows if i in found) >= 270


def test_grades_of_odd_rows(odd_docs, no_docs):
    ratings = odd_docs.selectExpr("doc_id", "1 as grade")
    assert grade_texts(odd_docs, ratings).count() == odd_docs.count()
    assert grade_texts(odd_docs, ratings.filter("false")).count() == odd_docs.count()
    assert grade_texts(no_docs, ratings).count() == 0
