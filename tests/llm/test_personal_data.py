"""Known formats equal their patterns read plainly; contexts discover planted identifiers."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import personal_data as pd

PLAIN = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m.group())
            luhn = sum(int(d) if i % 2 == 0 else (2 * int(d) - 9 if int(d) > 4 else 2 * int(d)) for i, d in enumerate(reversed(digits))) % 10 == 0
            good = (True, all(int(x) <= 255 for x in m.group().split(".")) if kind == 1 else True,
                    14 <= len(digits) <= 19 and luhn, 10 <= len(digits) <= 15)[kind]
            if good:
                out.append((m.start(), kind, m.end()))
    return sorted(out)


@settings(max_examples=2000, deadline=None)
@given(st.text(alphabet="ab1234.@+- ()é%\n05", max_size=60))
def test_known_formats(text):
    assert pd.known_formats(text) == plain_spans(text)


def test_chosen_texts():
    # Made up for the test.
    for text in ("a@b@c.d_e@f.g", "x@y.z@w.v", "1.2.3.4.5.6.7.8", "300.1.1.1 1.1.1.1", "4111 1111 1111 1111 4111-1111-1111-1111",
                 "+1 (988) 555-2485 +49 30 1234567", "9" * 3000, "a" * 3000 + "@", "٣.٣.٣.٣ ١٢٣", "000255.0.0.1"):
        assert pd.known_formats(text) == plain_spans(text), text


def test_contexts_find_unseen_identifiers(spark, tmp_path):
    # Made up for the test: numbers after "call me on" are phone numbers, with or without country code.
    texts = [f"é please call me on +1 (988) 555-{1000 + i} today" for i in range(12)]
    texts += ["so call me on 988-555-7777, thanks", "order number 988-555-7777", None, "", "mail a@b.cc"]
    texts += [texts[0]] * 20 + ["x " * 100_000]
    spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, spans int").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in pd.document_personal_data(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    assert got[12].spans == "phone:14:26" and got[12].n_phone == 0
    assert got[13].spans == got[14].spans == got[15].spans == ""
    for i, t in enumerate(texts):
        written = ",".join(f"{pd.KINDS[k]}:{a}:{b}" for a, k, b in plain_spans(t or ""))
        assert got[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert i == 12 or got[i].spans == written
    assert pd.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
