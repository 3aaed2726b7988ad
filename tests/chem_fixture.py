"""A small hand-made chemical data set with known answers.

All names, keys and ratings are made up for the tests.  The rows exercise
duplicates after cleaning, padded keys, keys missing from the registry, a
null rating, an empty list key, repeated list keys and the three accepted
rating prefixes.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from toxtally.plans.elt import RawTables

REGISTRY = [
    ("C1", " 1-1 ", "Alpha Oxide"),
    ("C2", "1-1", "ALPHA OXIDE"),
    ("C3", "2-2", "Beta Salt"),
    ("C4", "3-3", "Gamma Oxide"),
    ("C5", "4-4", "Delta"),
]
USES = [
    ("1-1", " personal_care hair", "U1"),
    ("1-1", "personal_care skin", "U2"),
    ("1-1", "Auto", "U3"),
    ("2-2", "personal_care", "U4"),
    ("2-2", "food additive", "U5"),
    ("3-3", "personal_care", "U6"),
    ("9-9", "orphan", "U7"),
]
PRODUCTS = [
    ("P1", "1-1", "x", "Shampoo", "A", "label"),
    ("P2", "1-1", "x", "SHAMPOO", "B", "label"),
    ("P3", "2-2", "x", "shampoo", "A", "label"),
    ("P4", "3-3", "x", "", "A", "label"),
    ("P5", "9-9", "x", "ghost", "A", "label"),
]
SAFER = [
    ("2-2", "beta salt", "solvent", "Green [Circle]"),
    ("2-2", "beta salt", "solvent", "Yellow [Triangle]"),
    ("3-3", "gamma oxide", "solvent", "Half Green [Circle]"),
    ("4-4", "delta", "solvent", "Grey [Square]"),
    ("5-5", "epsilon", "solvent", None),
]
HAZARDS = [
    ("cancer", "1-1", "alpha oxide"),
    ("cancer", "1-1", "alpha oxide"),
    ("cancer", "", "blank"),
    ("reproductive", " 1-1", "alpha oxide"),
    ("greenhouse_gas", "3-3", "gamma oxide"),
]

# Expected profile: CASRN, Name, numCategories, numProducts, isSafe,
# ToxicityScore, isToxic, isUnknown.
EXPECTED_PROFILE = {
    ("1-1", "alpha oxide", 2, 2, 0, 2, 1, 0),
    ("2-2", "beta salt", 2, 1, 1, 0, 0, 0),
    ("3-3", "gamma oxide", 1, 1, 1, 1, 1, 0),
    ("4-4", "delta", 0, 0, 0, 0, 0, 1),
}

# Expected summaries: key, numChemicals, numToxic, numSafe, numUnknown, sumToxicity.
EXPECTED_CATEGORIES = {
    ("personal_care", 3, 2, 2, 0, 3),
    ("Auto", 1, 1, 0, 0, 2),
    ("food", 1, 0, 1, 0, 0),
}
EXPECTED_PRODUCTS = {
    ("shampoo", 3, 2, 1, 0, 4),
    ("", 1, 1, 1, 0, 1),
}


def raw_tables(spark: SparkSession, products=PRODUCTS, hazards=HAZARDS, registry=REGISTRY) -> RawTables:
    return RawTables(
        registry=spark.createDataFrame(registry, "CODE string, CASRN string, Name string"),
        uses=spark.createDataFrame(USES, "CASRN string, Description_CPCAT string, CODE string"),
        products=spark.createDataFrame(
            products,
            "CODE string, CASRN string, ChemicalName string, ProductName string, Manufacturer string, Source string",
        ),
        safer=spark.createDataFrame(
            SAFER, "CAS string, Chemical_Name string, Functional_Use string, List_Call string"
        ),
        hazards=spark.createDataFrame(hazards, "list_name string, CAS_Registry_Number string, Chemical_Name string"),
    )
