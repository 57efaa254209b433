from pyspark.sql import functions as F

from chartaudit.plans.prediction import diagnosis_code_prediction
from chartaudit.plans.stay_terms import stay_terms
from tests.helpers import doc, docs_frame, sentence, stay


def test_suggests_code_seen_with_token_in_past_stays(spark):
    rows = []
    # Made-up past stays: "aplasie" always comes with D61.9, "escarre" with L89.
    for i in range(12):
        code = f"T{i}"
        day = f"2023-{1 + i % 9:02d}-10"
        end = f"2023-{1 + i % 9:02d}-20"
        diag = ["D61.9"] if i % 2 == 0 else ["L89.1"]
        word = "aplasie" if i % 2 == 0 else "escarre"
        rows.append(stay(code, f"P{i}", day, end, diagnoses=diag))
        rows.append(doc(f"CR_{i}", f"P{i}", date=f"{day[:8]}12T10:00:00Z",
                        sentences=[sentence(f"Patient avec {word} confirmée."), sentence("Suivi habituel prévu.")]))
    # Later stays: the first lacks D61.9 despite the word; the second is coded.
    rows.append(stay("N1", "Q1", "2024-02-01", "2024-02-10", diagnoses=["C50.9"]))
    rows.append(doc("CR_N1", "Q1", date="2024-02-05T10:00:00Z", sentences=[sentence("Aplasie sévère.")]))
    rows.append(stay("N2", "Q2", "2024-02-01", "2024-02-10", diagnoses=["D61.9"]))
    rows.append(doc("CR_N2", "Q2", date="2024-02-05T10:00:00Z", sentences=[sentence("Aplasie sévère.")]))
    out = diagnosis_code_prediction(docs_frame(spark, rows), "2024-01-01", top_k=3)
    got = {(r["code_visite"], r["code"]) for r in out.where(F.col("rank") == 1).collect()}
    assert ("N1", "D61.9") in got or ("N1", "D61") in got
    assert not any(v == "N2" and c in ("D61.9", "D61") for v, c in got)


def test_stays_with_equal_days_share_one_set_of_terms(spark):
    rows = [stay(f"S{k}", "000000000X", "2024-01-01", "2024-01-05") for k in range(20)]
    rows += [stay("T", "000000000X", "2024-01-04", "2024-01-09"), stay("U", "P", "2024-01-01", "2024-01-05")]
    rows += [doc("A", "000000000X", date="2024-01-02", sentences=[sentence("Fièvre."), sentence("Toux.", tags_free=None)]),
             doc("B", "000000000X", date="2024-01-05", sentences=[sentence("Aplasie, fièvre.")])]
    stays, terms = stay_terms(docs_frame(spark, rows), ["SANS_NEGATION"])
    assert sorted(map(tuple, stays.collect())) == [*sorted((f"S{k}", "S0") for k in range(20)), ("T", "T")]
    assert sorted(map(tuple, terms.collect())) == [("S0", "aplasie"), ("S0", "fievre"), ("T", "aplasie"), ("T", "fievre")]
