"""Entity resolution against a brute-force union-find, and an idempotent merge."""

import random

from pyspark.sql import functions as F

from builders import tables
from hirescope.functions.expressions import is_plain, plain_key, text_key
from hirescope.plans import people


def brute_components(rows):
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def key_email(e):
        local, _, _ = e.partition("@")
        domain = e.rsplit("@", 1)[-1]
        return local.replace(".", "").strip().lower() + "@" + domain.lower()

    for i in range(len(rows)):
        for j in range(i):
            a, b = rows[i], rows[j]
            same_email = key_email(a["email"]) == key_email(b["email"])
            same_phone = a["phone"] is not None and b["phone"] is not None and (
                (a["first_name"].lower(), a["last_name"].lower(), a["phone"]) ==
                (b["first_name"].lower(), b["last_name"].lower(), b["phone"]))
            if same_email or same_phone:
                parent[find(i)] = find(j)
    comps = {}
    for i in range(len(rows)):
        comps.setdefault(find(i), []).append(i + 1)
    return {m: (min(ms), len(ms)) for ms in comps.values() for m in ms}


def test_components_follow_chains(spark):
    rnd = random.Random(5)
    # Made-up people: few names, emails and phones so that links chain.
    rows = [{"first_name": rnd.choice(["Ann", "Bo", "Cy"]), "last_name": rnd.choice(["Lee", "Ng"]),
             "email": f"{rnd.choice(['a.b', 'ab', 'cd', 'c.d', 'ef'])}{rnd.randint(0, 9)}@example.test",
             "phone": rnd.choice([None, "555-0101", "555-0102", "555-0103"])} for _ in range(120)]
    t = tables(spark, cands=rows)
    got = {r["candidate_id"]: (r["person_id"], r["person_size"])
           for r in people.candidate_entity_resolution(t).collect()}
    assert got == brute_components(rows)


def test_plain_keys_are_equal_exactly_when_text_keys_are(spark):
    chars = [chr(c) for c in range(0x20, 0x7F)]
    values = spark.createDataFrame([(f"{a}{b}",) for a in chars for b in chars] + [("",), ("a  ",)], "v string")
    assert values.where(~is_plain("v")).count() == 0
    both = values.agg(F.count_distinct(text_key("v")).alias("text"), F.count_distinct(plain_key("v")).alias("plain"),
                      F.count_distinct(text_key("v"), plain_key("v")).alias("pairs")).first()
    assert both["text"] == both["plain"] == both["pairs"]
    assert spark.createDataFrame([("é",), ("\uff15",), ("5\n",), ("\t",)], "v string").where(is_plain("v")).count() == 0


def test_phones_and_names_match_whatever_case_accents_or_digits(spark):
    # Made-up people; the third phone has full-width digits.
    same = {"first_name": "José", "last_name": "Lee", "phone": "555 x1"}
    t = tables(spark, cands=[same, {**same, "first_name": "JOSE ", "phone": "555 X1 "},
                             {**same, "phone": "\uff15\uff15\uff15 x1"}, {**same, "last_name": "Li"},
                             {**same, "phone": "555 x2"}, {**same, "phone": None}])
    got = {r["candidate_id"]: r["person_id"] for r in people.candidate_entity_resolution(t).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}


def test_names_are_compared_only_where_phones_may_be_equal(spark):
    # Made-up phones; the last one has full-width digits.
    phones = ["555 x1", "555 X1 ", "555 x2", None, "777", "\uff17\uff17\uff17"]
    t = tables(spark, cands=[{"phone": p} for p in phones])
    assert {r["id"] for r in people._may_share_phone(t.cands).collect()} == {1, 2, 5, 6}


def test_only_groups_that_link_candidates_are_joined_back(spark):
    cands = tables(spark, cands=[{"email": e} for e in ("a@x.test", "b@x.test", "a@x.test")]).cands
    assert sorted(tuple(r) for r in people._group_ids(cands, [F.col("email")], 0).collect()) == [(1, 2), (3, 2)]


def test_merge_is_idempotent(spark):
    t = tables(spark, cands=[{"email": "x.y@example.test"}, {"email": "xy@example.test"}],
               apps=[{"candidate_id": 2}, {"candidate_id": 1}, {"candidate_id": 77}])
    persons = people.candidate_entity_resolution(t)
    once = people.merge_applications(t.apps, persons)
    twice = people.merge_applications(once, persons)
    first = sorted(tuple(r) for r in once.select("id", "original_candidate_id", "candidate_id").collect())
    assert first == [(1, 2, 1), (2, 1, 1), (3, 77, 77)]
    assert sorted(tuple(r) for r in twice.select("id", "original_candidate_id", "candidate_id").collect()) == first
