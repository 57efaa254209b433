"""Declared schemas of the clinical tables.

Reading with an explicit schema avoids inference over large folders and fixes
the column types every operator relies on.
"""

from pyspark.sql.types import (
    ArrayType, BinaryType, DateType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

LIBELLE = StructType([StructField("libelle", StringType())])

SENTENCE = StructType([
    StructField("texte", StringType()),
    StructField("type", StringType()),
    StructField("ordre", IntegerType()),
    StructField("tagAvec", ArrayType(StringType())),
    StructField("tagSans", ArrayType(StringType())),
])

DOCUMENT = StructType([
    StructField("id", StringType()),
    StructField("ipp", StringType()),
    StructField("source", StringType()),
    StructField("context", StringType()),
    StructField("dateDebut", StringType()),
    StructField("dateFin", StringType()),
    StructField("titre", StringType()),
    StructField("service", StringType()),
    StructField("providerOrganisation", StringType()),
    StructField("texte", StringType()),
    StructField("type", LIBELLE),
    StructField("sousType", LIBELLE),
    StructField("phrases", ArrayType(SENTENCE)),
    StructField("actes", ArrayType(StructType([StructField("uri", StringType())]))),
    StructField("diagnostics", ArrayType(StructType([
        StructField("uri", StringType()), StructField("type", StringType())]))),
    StructField("indexed_at", TimestampType()),
])

PATIENT = StructType([
    StructField("ipp", StringType()),
    StructField("context", StringType()),
    StructField("identite", StructType([
        StructField("sexe", StringType()),
        StructField("anneeNaissance", IntegerType()),
        StructField("codePostal", StringType()),
    ])),
    StructField("sejours", ArrayType(StructType([
        StructField("code_visite", StringType()),
        StructField("entreele", StringType()),
        StructField("sortie", StringType()),
        StructField("documents", ArrayType(StructType([
            StructField("id", StringType()), StructField("source", StringType())]))),
        StructField("ecartsExamen", ArrayType(StructType([
            StructField("examen", StringType()), StructField("ecartJours", IntegerType())]))),
    ]))),
    StructField("updated_at", TimestampType()),
])

BILLING_GROUP = StructType([
    StructField("code_visite", StringType()),
    StructField("ghm_code", StringType()),
    StructField("ghm_lib", StringType()),
    StructField("sortie", DateType()),
    StructField("loaded_at", TimestampType()),
])

RULE = StructType([
    StructField("keyword", StringType()),
    StructField("codes", StringType()),
    StructField("commentaire", StringType()),
])

SOURCE_FILE = StructType([
    StructField("path", StringType()),
    StructField("modified", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])

TABLE_SCHEMAS = {
    "clinical_docs": DOCUMENT,
    "patient_records": PATIENT,
    "billing_groups": BILLING_GROUP,
    "keyword_rules": RULE,
    "source_files": SOURCE_FILE,
}
