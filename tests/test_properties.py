"""Property tests: code folds and exact code arrays against plain Python."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chartaudit.functions import codes as C

CODE = st.text(alphabet="AB1.", min_size=0, max_size=5)
STAY = st.one_of(st.none(), st.lists(st.one_of(st.none(), CODE), max_size=6))


def fold(items):
    acc = ""
    for item in items or []:
        if item is None or item in acc:
            continue
        acc += "," + item
    return acc


def diag_items(codes):
    return [None if c is None else (f"{c},{c[:3]}" if len(c) >= 3 else c) for c in codes or []]


def exact_array(codes):
    out = []
    for c in codes or []:
        if c is None:
            continue
        for item in ([c, c[:3]] if len(c) >= 3 else [c]):
            if item not in out:
                out.append(item)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(STAY, min_size=1, max_size=25))
def test_folds_match_model(spark, stays):
    schema = "i int, actes array<struct<uri:string>>, diagnostics array<struct<uri:string,type:string>>"
    rows = [(i, None if s is None else [{"uri": None if c is None else f"ccam:{c}"} for c in s],
             None if s is None else [{"uri": None if c is None else f"cim10:{c}", "type": "associe"} for c in s])
            for i, s in enumerate(stays)]
    df = spark.createDataFrame(rows, schema).select(
        "i", C.fold_procedures("actes").alias("a"), C.fold_diagnoses("diagnostics").alias("d"),
        C.diagnosis_code_array("diagnostics").alias("da"))
    got = {r["i"]: (r["a"], r["d"], r["da"]) for r in df.collect()}
    for i, s in enumerate(stays):
        assert got[i] == (fold(s), fold(diag_items(s)), exact_array(s))
