"""The filter audit against running every order of the filters over the documents themselves."""

from __future__ import annotations

from itertools import permutations

from tessera.llm.filter_audit import audit_orders, text_failures

FILTERS = "PQR"


def run_orders(docs):
    """Steps of all orders for ``docs``: (part, set of failed filters, good, toxic)."""
    out = {}
    for part in {doc[0] or "" for doc in docs}:
        mine = [doc[1:] for doc in docs if (doc[0] or "") == part]
        shares = dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = mine
            for step, name in enumerate(order, 1):
                fails = [doc for doc in mine if name in doc[0]]
                removed = [doc for doc in left if name in doc[0]]
                left = [doc for doc in left if name not in doc[0]]
                shares[name] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), len(fails) - len(removed), sum(doc[0] == name for doc in fails),
                    sum(doc[1] is True for doc in removed), sum(doc[2] is True for doc in removed)]
        for (at, order, step), row in out.items():
            if at == part:
                row.append(shares[order[step - 1]])
    return out


def test_every_order_and_step(spark):
    docs = [("a", "", True, False), ("a", "P", True, True), ("a", "PQ", None, True), ("a", "PQ", None, True), ("a", "R", False, None),
            (None, "PQR", True, True), ("", "Q", True, False), ("c", "", False, False)]
    rows = [(part, *(name in failed for name in FILTERS), good, toxic, 0) for part, failed, good, toxic in docs]
    frame = spark.createDataFrame(rows, "part string, P boolean, Q boolean, R boolean, good boolean, toxic boolean, mask int")
    got = {(row[0], row[1], row[2]): list(row[3:]) for row in audit_orders(frame, FILTERS).collect()}
    assert got == run_orders(docs)
    assert audit_orders(frame.limit(0), FILTERS).collect() == []


def test_text_filters(spark):
    words = " ".join(f"w{n}" for n in range(200))
    texts = {1: words, 2: words, 3: None, 4: "", 5: words + " #", 6: "A" * 60 + words, 7: "x " * 300, 8: words, None: words}
    failed = {1: "", 2: "E", 3: "A", 4: "AE", 5: "D", 6: "C", 7: "B", 8: "E", None: ""}
    docs = spark.createDataFrame([(n, text, "en", "clash") for n, text in [*texts.items(), (1, words)]], "doc_id bigint, text string, lang string, words string")
    got = sorted(((row.doc_id or 0, "".join(name for name in "ABCDE" if row[name])) for row in text_failures(docs).collect()))
    assert got == sorted([(n or 0, names) for n, names in failed.items()] + [(1, "")])
