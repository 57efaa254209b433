"""Builders of small document rows for tests."""

from chartaudit.sources.schemas import DOCUMENT


def sentence(text, tags_free=("SANS_NEGATION",), tags_with=(), order=None, kind="texte"):
    return {"texte": text, "type": kind, "ordre": order, "tagAvec": list(tags_with),
            "tagSans": list(tags_free) if tags_free is not None else None}


def doc(id_, ipp, source="CR", date="2024-03-10T10:00:00.000+0000", date_end=None, sentences=(),
        type_label="Consultation", context="current", actes=None, diagnostics=None,
        indexed_at="2024-03-11 00:00:00", texte=None, sous_type="Suivi"):
    import datetime as dt

    phrases = None if sentences is None else [
        dict(s, ordre=s["ordre"] if s["ordre"] is not None else i + 1) for i, s in enumerate(sentences)]
    return {
        "id": id_, "ipp": ipp, "source": source, "context": context, "dateDebut": date, "dateFin": date_end,
        "titre": f"titre {id_}", "service": "Onco", "providerOrganisation": "Site A",
        "texte": texte if texte is not None else ("\n".join(s["texte"] or "" for s in sentences or []) or None),
        "type": {"libelle": type_label} if type_label is not None else None,
        "sousType": {"libelle": sous_type} if sous_type is not None else None,
        "phrases": phrases,
        "actes": [{"uri": f"ccam:{a}"} for a in actes] if actes is not None else None,
        "diagnostics": [{"uri": f"cim10:{c}", "type": t} for c, t in diagnostics] if diagnostics is not None else None,
        "indexed_at": dt.datetime.fromisoformat(indexed_at),
    }


def stay(code, ipp, start, end, diagnoses=(), procedures=(), context="current", indexed_at="2024-06-01 00:00:00"):
    return doc(f"PMSI_{code}", ipp, source="PMSI", date=f"{start}T00:00:00.000+0000",
               date_end=f"{end}T00:00:00.000+0000", sentences=None, type_label="PMSI", context=context,
               actes=list(procedures), diagnostics=[(c, "principal" if i == 0 else "associe")
                                                    for i, c in enumerate(diagnoses)],
               indexed_at=indexed_at, texte=None, sous_type=None)


def docs_frame(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT)
