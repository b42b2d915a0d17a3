"""A brute-force model of the load: versions applied one at a time, in seq
order, to in-memory tables, the way a row-by-row loader with stored
procedures would.  Tests compare the set-based Spark load against it."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

NUMERAL = re.compile(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")
CONF = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def rows(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def key(s):
    return None if s is None else s.rstrip(" ").lower()


def cut(s, n):
    return None if s is None else s[:n]


def half_up(x, places):
    return Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def coord(x):
    if x is None or x != x:
        return None
    return half_up(repr(x), 6)


def salary(text):
    if text is None:
        return None, None
    t = text.upper().replace("$", "").replace("K", "").replace(" ", "")
    if "-" not in t:
        return None, None
    i = t.index("-")

    def side(s):
        if not NUMERAL.match(s):
            return None
        v = half_up(s, 2) * 1000
        return v if abs(v) < Decimal(10) ** 16 else None
    return side(t[:i]), side(t[i + 1:])


def tokens(text):
    if text is None or text.strip(" ") == "":
        return None
    return [p.strip(" ") for p in text.split(",") if p.strip(" ") != ""]


def latest(replies, ok=lambda r: True):
    best = {}
    for r in replies:
        if not ok(r):
            continue
        k = (r["job_id"], r["seq"])
        rank = (r["received_at"], r.get("payload") is not None, r.get("payload") or "")
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def parse(payload):
    """('none'|'invalid'|'array'|'other', value)."""
    if payload is None:
        return "none", None
    try:
        v = json.loads(payload)
    except ValueError:
        return "invalid", None
    if v is None:
        return "none", None
    return ("array", v) if isinstance(v, list) else ("other", v)


def confidence(v):
    if v is None or isinstance(v, bool):
        return None
    s = str(v).strip() if not isinstance(v, float) else repr(v)
    if not CONF.match(s):
        return None
    d = Decimal(s)
    if d >= 10:
        return None
    r = half_up(d, 4)
    return r if abs(r) < 10 else None


def simulate(base: str) -> dict:
    posts = {}
    for r in rows(base, "postings"):
        posts.setdefault(r["seq"], r)
    phr = latest(rows(base, "phrase_results"))
    ent = latest(rows(base, "entity_results"))
    sen = {}
    for r in rows(base, "sentiment_results"):
        if r["error"] is not None:
            continue
        k = (r["job_id"], r["seq"])
        rank = (r["received_at"], r["positive"], r["neutral"], r["negative"], r["label"])
        rank = tuple((x is not None, x) for x in rank)
        if k not in sen or rank > sen[k][0]:
            sen[k] = (rank, r)
    dims = {d: {} for d in ("company", "location", "role", "portal", "date", "skill")}
    counters = {d: 0 for d in dims}
    counters.update(link=0, phrase=0, entity=0)
    fact, links, phrases, entities, audit, rejects = {}, {}, {}, {}, [], {}

    def upsert(dim, k, names, attrs, seq, pos=0):
        table = dims[dim]
        if k not in table:
            counters[dim] += 1
            table[k] = {"id": counters[dim], "names": names, "attrs": dict(attrs)}
            op = "INSERT"
        else:
            for a, v in attrs.items():
                if v is not None:
                    table[k]["attrs"][a] = v
            op = "UPDATE"
        return table[k], op

    for seq in sorted(posts):
        p = posts[seq]
        jid = p["job_id"]
        pk, pv = parse((phr.get((jid, seq)) or {}).get("payload"))
        ek, ev = parse((ent.get((jid, seq)) or {}).get("payload"))
        toks = tokens(p["skills"])
        reasons = [n for n, bad in [
            ("missing_company", p["company"] is None), ("missing_city", p["location"] is None),
            ("missing_country", p["country"] is None), ("missing_role", p["role"] is None),
            ("missing_portal", p["job_portal"] is None),
            ("skill_too_long", any(len(t) > 255 for t in (toks or []))),
            ("bad_phrase_payload", pk == "invalid" or (pk == "array" and any(
                isinstance(e, dict) and e.get("phrase") is not None and len(str(e["phrase"])) > 255
                for e in pv))),
            ("bad_entity_payload", ek == "invalid" or (ek == "array" and any(
                isinstance(e, dict) and ((e.get("entity") is not None and len(str(e["entity"])) > 255)
                                         or (e.get("type") is not None and len(str(e["type"])) > 100))
                for e in ev))),
        ] if bad]
        if reasons:
            rejects[seq] = (jid, reasons)
            continue
        company = cut(p["company"], 255)
        c, op = upsert("company", key(company), (company,),
                       {"size": p["company_size"], "profile": p["company_profile"]}, seq)
        audit.append((seq, "Company_Dimension_Table", op, c["id"],
                      ("Company Added: " if op == "INSERT" else "Company Updated: ") + c["names"][0]))
        city, country = cut(p["location"], 255), cut(p["country"], 255)
        loc, op = upsert("location", (key(city), key(country)), (city, country),
                         {"lat": coord(p["latitude"]), "lon": coord(p["longitude"])}, seq)
        audit.append((seq, "Location_Dimension_Table", op, loc["id"],
                      ("Location Added: " if op == "INSERT" else "Location Updated: ")
                      + loc["names"][0] + ", " + loc["names"][1]))
        role = cut(p["role"], 255)
        r, op = upsert("role", key(role), (role,), {}, seq)
        audit.append((seq, "Role_Dimension_Table", op, r["id"],
                      ("Role Added: " if op == "INSERT" else "Role Updated: ") + r["names"][0]))
        portal = cut(p["job_portal"], 255)
        po, op = upsert("portal", key(portal), (portal,), {}, seq)
        audit.append((seq, "Portal_Dimension_Table", op, po["id"],
                      ("Portal Added: " if op == "INSERT" else "Portal Updated: ") + po["names"][0]))
        d = p["job_posting_date"]
        date_id = None
        if d is not None:
            dd, op = upsert("date", d, (d,), {}, seq)
            date_id = dd["id"]
            audit.append((seq, "Date_Dimension_Table", op, date_id,
                          ("Date Added: " if op == "INSERT" else "Date Updated: ") + d.isoformat()))
        smin, smax = salary(p["salary_range"])
        s = sen.get((jid, seq))
        score = label = None
        if s is not None:
            r_ = s[1]
            if None not in (r_["positive"], r_["neutral"], r_["negative"]):
                score = half_up(repr(max(r_["positive"], r_["neutral"], r_["negative"])), 4)
                label = ("Negative" if score < Decimal("0.4") else
                         "Positive" if score > Decimal("0.6") else "Neutral")
        benefits = None if p["benefits"] is None else p["benefits"].translate(
            {ord("{"): None, ord("}"): None, ord("'"): None})
        new = {"company_id": c["id"], "location_id": loc["id"], "role_id": r["id"],
               "portal_id": po["id"], "date_id": date_id}
        attrs = {"job_title": cut(p["job_title"], 255), "job_description": p["job_description"],
                 "experience": cut(p["experience"], 100), "qualifications": p["qualifications"],
                 "salary_min": smin, "salary_max": smax, "work_type": cut(p["work_type"], 100),
                 "preference": cut(p["preference"], 255), "benefits": benefits,
                 "contact_person": cut(p["contact_person"], 255),
                 "contact_number": cut(p["contact"], 50),
                 "responsibilities": p["responsibilities"], "sentiment_score": score,
                 "sentiment_label": label}
        if jid not in fact:
            fact[jid] = dict(new, **attrs)
            t = attrs["job_title"]
            audit.append((seq, "Job_Fact_Table", "INSERT", jid,
                          "New Job Created: " + (t[:50] if t else "")))
        else:
            row = fact[jid]
            row.update(new)
            for a, v in attrs.items():
                if v is not None:
                    row[a] = v
            wt = row["work_type"]
            audit.append((seq, "Job_Fact_Table", "UPDATE", jid,
                          "Job Updated. Status: " + (wt or "")))
        if toks is not None:
            ids = []
            for pos, t in enumerate(toks):
                sk, op = upsert("skill", key(t), (t,), {}, seq, pos)
                ids.append(sk["id"])
                audit.append((seq, "Skill_Dimension_Table", op, sk["id"],
                              ("Skill Added: " if op == "INSERT" else "Skill Updated: ")
                              + sk["names"][0]))
            wanted = set(ids)
            mine = {i: l for i, l in links.items() if l[0] == jid}
            for i, l in mine.items():
                if l[1] not in wanted:
                    del links[i]
            have = {l[1] for i, l in mine.items()}
            for sid in ids:
                if sid not in have:
                    counters["link"] += 1
                    links[counters["link"]] = (jid, sid)
        for kind, (state, val), table, cname in [
                ("phrase", (pk, pv), phrases, "phrase"), ("entity", (ek, ev), entities, "entity")]:
            if state != "array":
                continue
            elems = []
            for e in val:
                e = e if isinstance(e, dict) else {}
                if kind == "phrase":
                    name = e.get("phrase")
                    name = None if name is None else str(name)
                    k = key(name)
                    elems.append((k, {"phrase": name,
                                      "source_field": e.get("source") if e.get("source") is not None else "Description"}))
                else:
                    name, typ = e.get("entity"), e.get("type")
                    k = None if name is None or typ is None else (key(name), key(typ))
                    elems.append((k, {"entity_name": name, "entity_type": typ,
                                      "confidence": confidence(e.get("confidence"))}))
            keys = {k for k, _ in elems if k is not None}
            mine = {i: row for i, row in table.items() if row["job_id"] == jid}
            have = set()
            for i, row in mine.items():
                if row["_key"] is None or row["_key"] not in keys:
                    del table[i]
                else:
                    have.add(row["_key"])
                    last = [v for k, v in elems if k == row["_key"]][-1]
                    if kind == "phrase":
                        row["source_field"] = last["source_field"]
                    else:
                        row["confidence"] = last["confidence"]
            for k, v in elems:
                if k is None or k not in have:
                    counters[kind] += 1
                    table[counters[kind]] = dict(v, job_id=jid, _key=k)
    return {"dims": dims, "fact": fact, "links": links, "phrases": phrases,
            "entities": entities, "audit": audit, "rejects": rejects}
