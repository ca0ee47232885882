"""Fill-in-the-middle texts against a plain version that copies strings, and the way back."""

import hashlib
import re

from posrent.llm import fill_middle


def plain_version(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(tokens)
    if not text or h[2] % 100 >= 90 or any(s in text for s in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_arranged_texts_match_the_plain_version_and_come_back(spark, odd_rows, no_docs):
    # Invented texts, some with sentinels or parts of one.
    rows = odd_rows + [(n, f"né{n} <P <S< M> don't <{n}>\n" * (n % 5) + "M><P"[:n % 4]) for n in range(100, 400)]
    rows += [(400, "has <S> in it"), (401, "<M>"), (402, "<"), (403, "\0 null \0 byte")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, form string")
    made = fill_middle.fill_in_middle(docs, ["doc_id", "text", "form"])
    back = fill_middle.restore_texts(made, made.columns).collect()
    assert len(back) == len(rows)
    forms = set()
    for r in back:
        n, form, prefix, middle, arranged = plain_version(r.doc_id, r.text)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.arranged) == (n, form, prefix, middle, arranged)
        assert r.restored == (r.text or "")
        assert r.output_sha256 == hashlib.sha256(arranged.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}
    none = fill_middle.fill_in_middle(no_docs, ["doc_id"])
    assert none.count() == 0 and fill_middle.restore_texts(none, ["doc_id"]).count() == 0
