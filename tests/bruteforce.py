"""Plain-Python statements of the record semantics, used to check the Spark jobs.

Slow and single-process on purpose: it reads a table with pyarrow and walks
rows one by one, so it shares no code with the library.
"""

import hashlib
import json
import re

import pyarrow.parquet as pq

STRUCTS = {"name": ["title", "first", "last"], "location": ["country", "city", "postcode"],
           "login": ["uuid", "username"], "dob": ["date", "age"]}
ORDER = ["gender", "name", "location", "email", "login", "dob", "phone", "cell", "nat"]


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def leaf_text(x):
    if x is None or isinstance(x, (dict, list)):
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    return json.dumps(x)


def load_object(value):
    """(obj or None, malformed flag) for a message value."""
    if value is None or len(value) == 0:
        return None, False
    try:
        text = bytes(value).decode("utf-8") if isinstance(value, (bytes, bytearray, memoryview)) else value
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None, True
    if not isinstance(obj, dict):
        return None, True
    return obj, False


def leaves(obj):
    """Flat dict of the fifteen leaves, plus whether a declared field had the wrong shape."""
    out, bad = {}, False
    obj = obj or {}
    for top in ORDER:
        if top in STRUCTS:
            v = obj.get(top)
            if v is not None and not isinstance(v, dict):
                bad = True
            for sub in STRUCTS[top]:
                x = v.get(sub) if isinstance(v, dict) else None
                if isinstance(x, (dict, list)):
                    bad = True
                out[f"{top}_{sub}"] = leaf_text(x)
        else:
            v = obj.get(top)
            if isinstance(v, (dict, list)):
                bad = True
            out[top] = leaf_text(v)
    return out, bad


def distinct_messages(folder):
    seen = {}
    for r in rows(folder, "profile_messages"):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return seen


def parse_all(folder):
    out = {}
    for pos, r in distinct_messages(folder).items():
        obj, _ = load_object(r["value"])
        out[pos] = leaves(obj)[0]
    return out


def sha(x):
    return None if x is None else hashlib.sha256(x.encode("utf-8")).hexdigest()


def join(sep, *parts):
    return sep.join(p for p in parts if p is not None)


def domain(email):
    return None if email is None else email.rsplit("@", 1)[-1]


def analytics_row(lv):
    return (lv["gender"], join(" ", lv["name_first"], lv["name_last"]),
            join(" ", lv["location_country"], lv["location_city"], lv["location_postcode"]),
            domain(lv["email"]), lv["login_username"], lv["dob_age"], lv["nat"], lv["location_country"])


def secure_row(lv):
    return (lv["gender"], join(" ", lv["name_first"], lv["name_last"]),
            join(" ", lv["location_country"], lv["location_city"], lv["location_postcode"]),
            sha(lv["email"]), domain(lv["email"]), lv["login_username"], lv["dob_date"], lv["dob_age"],
            sha(lv["phone"]), sha(lv["cell"]), lv["nat"])


def reasons(value):
    if value is None or len(value) == 0:
        return ["empty_payload"]
    obj, malformed = load_object(value)
    if malformed:
        return ["malformed_json"]
    lv, bad = leaves(obj)
    if bad:
        return ["malformed_json"]
    out = []
    if lv["login_username"] is None:
        out.append("missing_username")
    e = lv["email"]
    if e is None or not re.fullmatch(r"[^@]+@[^@]+", e, flags=re.S):
        out.append("bad_email")
    a = lv["dob_age"]
    if a is None or not re.fullmatch(r"[0-9]+", a) or not 0 <= int(a) <= 130:
        out.append("bad_age")
    return out


def first_profile(r):
    if r["status_code"] != 200 or r["body"] is None:
        return None
    try:
        body = json.loads(r["body"])
    except ValueError:
        return None
    if not isinstance(body, dict) or not isinstance(body.get("results"), list) or not body["results"]:
        return None
    first = body["results"][0]
    return first if isinstance(first, dict) else None
