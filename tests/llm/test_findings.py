import random
import re
import time

from addrsync.llm.leak_search import find_leaks
from addrsync.llm.private_terms import KINDS, PATTERNS, private_spans, sanitise, span_list
from addrsync.llm.secret_forest import find_candidates, find_secrets


def test_leaks_are_found_wherever_they_stand(spark, prose):
    items = {k: " ".join(f"q{k}w{j}" if j % 2 else w for j, w in enumerate(prose(12 + 9 * k, 700 + k).split())) for k in range(8)}
    docs = [(k, f"{prose(45 * k, k)} {text.upper()}, {prose(70, 20 + k)}") for k, text in items.items()]
    docs += [(50 + k, prose(300, 40 + k)) for k in range(10)] + [(90, " ".join(items[5].split()[:20]))]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(table, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()}
    assert found == {(k, k) for k in items}


def test_short_items_are_found_in_longer_texts(spark, prose):
    items = {k: " ".join(f"s{k}w{j}" for j in range(k)) for k in range(1, 9)}
    docs = [(k, f"{prose(60 * k, k)} {text} {prose(70, 20 + k)}") for k, text in items.items()] + [(50, prose(300, 50))]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = find_leaks(table, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in items}


def test_leaks_of_odd_rows(spark, odd_docs, no_docs):
    items = odd_docs.selectExpr("doc_id as item_id", "text").filter("item_id in (1, 2, 5)")
    assert {r.doc_id for r in find_leaks(odd_docs, items).collect()} == {5, 6, 7, None}
    assert find_leaks(no_docs, items).count() == 0 and find_leaks(odd_docs, items.filter("false")).count() == 0


# Addresses and numbers in these tests are made up.
def test_personal_data_has_exact_places(spark):
    text = "é a@b.co_x@d.org 10.0.0.1.5 999.1.1.1 or 4111 1111-1111 1111 or +1 (234) 567-89."
    found = [("email", "a@b.co"), ("email", "_x@d.org"), ("ip", "10.0.0.1"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (234) 567-89")]
    row = private_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).select(span_list(KINDS).alias("s")).first()
    assert row.s == ",".join(f"{kind}:{text.index(v)}:{text.index(v) + len(v)}" for kind, v in found)


def expected_spans(text):
    """The base patterns as plain searches, each match tested afterwards."""

    def luhn(digits):
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0

    def passes(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in patterns.items() for m in re.finditer(p, text) if passes(k, m[0]))


def test_personal_data_equals_plain_searches(spark):
    rng = random.Random(3)
    parts = ["a", "é", "@", "b.c", ".", "-", " ", "+", "(", ")", "1", "23", "4111 1111 1111 1111", "378282246310005", "10.0.0.255", "x@y.zz", "+49 30 1234567", "\n", "0-"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(1500)]
    texts += [" ".join(f"u{k}@h{k}.org {k}" for k in range(900))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.s for r in private_spans(table, least_contexts=10_000).select("doc_id", span_list(PATTERNS).alias("s")).collect()}
    assert found == {k: expected_spans(t) for k, t in enumerate(texts)}


def test_a_text_full_of_numbers_and_addresses_takes_seconds(spark):
    text = "\n".join(f"{k}, {k * 7919} u{k}@h.org" for k in range(100_000))
    started = time.monotonic()
    clean = sanitise(spark.createDataFrame([(1, text)], "doc_id long, text string"), least_contexts=10**9).first()
    assert clean.text == re.sub(r"u\d+@h.org", "[EMAIL]", text) and time.monotonic() - started < 60


def test_terms_that_give_an_entity_away_are_hidden(spark, prose):
    docs = [(i, f"{prose(9, i)} ask Zorblax at zb@mail.example {prose(9, 100 + i)}") for i in range(6)]
    docs += [(100 + i, prose(40, i) + " ask at") for i in range(60)]
    clean = {r.doc_id: r.text for r in sanitise(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert all("[TERM]" in clean[i] and "[EMAIL]" in clean[i] and "Zorblax" not in clean[i] for i in range(6))
    assert all(clean[i] == t for i, t in docs if i >= 100)


def test_copies_of_a_text_do_not_hide_its_terms(spark, prose):
    docs = [(i, f"{prose(9, i)} ask Zorblax at zb@mail.example {prose(9, 100 + i)}") for i in range(3)]
    docs += [(1000 + i, docs[0][1]) for i in range(500)] + [(100 + i, prose(40, i) + " ask at") for i in range(600)]
    clean = sanitise(spark.createDataFrame(docs, "doc_id long, text string")).filter("doc_id < 3 or doc_id >= 1000").collect()
    assert len(clean) == 503 and not any("Zorblax" in r.text for r in clean)


def test_terms_are_hidden_far_from_their_entity(spark, prose):
    docs = [(i, f"{prose(9, i)} ask Zorblax at zb@mail.example {prose(40, 100 + i)} said ZORBLAX.") for i in range(6)]
    docs += [(50, prose(30, 50) + " with Zorblax, alone")] + [(100 + i, prose(40, i) + " ask at said") for i in range(90)]
    clean = {r.doc_id: r.text for r in sanitise(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert not any("zorblax" in t.lower() for t in clean.values())
    assert clean[50] == docs[6][1].replace("Zorblax", "[TERM]") and all(clean[i] == t for i, t in docs if i >= 100)


def test_personal_data_of_odd_rows(odd_docs, no_docs):
    assert private_spans(odd_docs).count() == odd_docs.count()
    clean = sanitise(odd_docs)
    assert clean.columns == odd_docs.columns and clean.exceptAll(odd_docs).count() == 0
    assert sanitise(no_docs).count() == 0


def test_forest_tells_secrets_from_other_numbers(spark):
    """Made-up credentials: hexadecimal digests assigned to a token are secret, versions and paths are not."""
    import hashlib

    rows = []
    for i in range(120):
        value = hashlib.sha1(str(i).encode()).hexdigest()
        rows.append((i, f'set token = "{value}" now' if i % 2 else f"see /main/data/file{i}/version.{i}.txt here"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = find_candidates(docs.filter("doc_id < 80")).selectExpr("value", "before", "behind", "doc_id % 2 = 1 as is_secret")
    found = find_secrets(docs.filter("doc_id >= 80"), labelled).collect()
    assert len(found) == 40 and all(r.is_secret == (r.doc_id % 2 == 1) for r in found)


def test_candidates_begin_after_their_name(spark):
    """Made-up credentials: unquoted, short, without a digit, and with padding."""
    texts = ["token=abcdefgh12345678 end", 'password = "hunter"', "secret: correcthorse", "key=QUJDREVGR0hJSktMTU5PUDEy=="]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.value for r in find_candidates(docs).collect()}
    assert found == {0: "abcdefgh12345678", 1: "hunter", 2: "correcthorse", 3: "QUJDREVGR0hJSktMTU5PUDEy=="}
    labelled = find_candidates(docs).selectExpr("value", "before", "behind", "false as is_secret")
    assert all(r.probability is None for r in find_secrets(docs, labelled).collect())


def test_secrets_of_odd_rows(odd_docs, no_docs):
    none = find_candidates(no_docs).selectExpr("value", "before", "behind", "true as is_secret")
    assert all(r.is_secret and r.probability is None for r in find_secrets(odd_docs, none).collect())
    assert find_secrets(no_docs, none).count() == 0
