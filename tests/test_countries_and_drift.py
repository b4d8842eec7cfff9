"""Country names against a labelled list, and fields of JSON of any shape; all rows are made up for these tests."""

import json

from userlens.operators.countries import documents_with_country, reconciled_countries
from userlens.operators.offsets import partition_losses

KNOWN = ["St. Amel", "Osk", "Tarkana", "North Tarkana", "Hollin", "Hollin Islands", "East Varro", "Ürsala", "Côte d'Amarre", "Morvania",
         "New Corvath", "Galdera", "Galdero"]
#: What each spelling means; None where the list has no such country.
MEANT = {"Saint Amel": "St. Amel", "Republic of Osk": "Osk", "Tarkanna": "Tarkana", "N. Tarkana": "North Tarkana", "South Tarkana": None,
         "West Varro": None, "The Kingdom of East Varro": "East Varro", "Ursala": "Ürsala", "COTE D’AMARRE": "Côte d'Amarre",
         "Hollin Isles": "Hollin Islands", "Hollin": "Hollin", "Moravia": None, "Corvath": None, "Galder": None, "": None, "Republic": None}


def test_spellings_meet_their_country(spark):
    users = spark.createDataFrame([(c,) for c in [*MEANT, "Saint Amel", None]], "country string")
    countries = spark.createDataFrame([(n, n[:3]) for n in KNOWN], "name string, iso_a3 string")
    rows = reconciled_countries(users, countries).collect()
    assert {r.country: r.name for r in rows} == MEANT and len(rows) == len(MEANT)
    assert sum(r.user_count for r in rows) == len(MEANT) + 1
    assert reconciled_countries(users, countries.limit(0)).where("name IS NOT NULL").count() == 0


def test_country_from_the_longest_known_name(spark):
    docs = [("North Tarkana Elmar 1200", None, "North Tarkana"), ("Tarkana", None, "Tarkana"), ("Tarkanas X", None, None), ("", None, None),
            ("Osk 1", "", ""), ("Osk 1", "Hollin", "Hollin"), ("Land of  Two Spaces 9", None, "Land of  Two Spaces"), ("Osk 1", None, "Osk"),
            ("Osk 1", None, "Osk"), ("x", "Land of  Two Spaces", "Land of  Two Spaces"), (None, None, None)]
    table = spark.createDataFrame([d[:2] for d in docs], "adresse string, country string")
    countries = spark.createDataFrame([(n, "") for n in KNOWN], "name string, iso_a3 string")
    filled = documents_with_country(table, countries)
    want = sorted(((a, c) for a, _, c in docs), key=str)
    assert sorted(map(tuple, filled.collect()), key=str) == want
    assert sorted(map(tuple, documents_with_country(filled, countries).collect()), key=str) == want
    assert documents_with_country(table.limit(0), countries.limit(0)).count() == 0


def walk(value, above=""):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}
    for key, item in value.items():
        yield above + key, kinds[type(item)]
        if isinstance(item, dict):
            yield from walk(item, f"{above}{key}.")


def test_losses_of_a_partition(spark):
    offsets = [5, 6, 6, 9, 10, 12, 5, 5]
    df = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in offsets[:8 if p else 1]], "topic string, partition int, offset long")
    assert sorted(map(tuple, partition_losses(df).collect())) == [("t", 0, 5, 5, 1, 0, 0, 0), ("t", 1, 5, 12, 5, 3, 2, 3)]
