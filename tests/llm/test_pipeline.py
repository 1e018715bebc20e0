from corpus_pipeline import keep_good, keep_one_copy


def test_one_copy_stays_whatever_the_ids(spark, prose):
    a, b, c, d = (prose(80, k) for k in range(4))
    rows = [(5, a), (3, a + " end"), (3, b), (3, b), (None, c), (None, d), (None, a), (8, ""), (9, None)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    kept = keep_one_copy(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert found == sorted([(3, a + " end"), (3, b), (None, c), (None, d), (8, ""), (9, None)], key=str)


def test_quality_judges_every_row_by_its_own_text(spark, prose):
    good = [prose(120, k) + "." for k in range(30)]
    docs = spark.createDataFrame([(k // 2 if k < 28 else None, t) for k, t in enumerate(good)] + [(0, "bad"), (None, None)], "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in keep_good(spark, docs, "").collect()]
    assert len(kept) == len(set(kept)) and (0, "bad") not in kept and (None, None) not in kept
    assert (None, good[28]) in kept and (0, good[0]) in kept
