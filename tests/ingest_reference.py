"""Plain-Python reference for parsing landed responses and validating ticks.

Used by the tests as a brute-force check: JSON is parsed with the standard
library keeping number literals as text, and every rule is applied row by row.
"""
import json
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

FIELDS = ["id","rank","symbol","name","supply","maxSupply","marketCapUsd","volumeUsd24Hr","priceUsd","changePercent24Hr","vwap24Hr","explorer"]
NUM = {"supply":(20,8),"maxSupply":(20,8),"marketCapUsd":(20,2),"volumeUsd24Hr":(20,2),"priceUsd":(20,8),"changePercent24Hr":(10,4),"vwap24Hr":(20,8)}

def text(v):
    if v is None: return None
    if isinstance(v, str): return v
    if isinstance(v, bool): return "true" if v else "false"
    if isinstance(v, (dict, list)): return json.dumps(v, separators=(",", ":"))
    return v  # literal text kept by parse_float/parse_int

def load(root):
    return dedupe(pq.read_table(f"{root}/landed_responses.parquet").to_pylist())


def dedupe(t):
    seen = {}
    for r in t:
        seen.setdefault(r["seq"], r)
    return list(seen.values())

def elements(rows, arrays=True, objects=True):
    out = []
    for r in rows:
        if r["status"] != 200 or r["body"] is None: continue
        try:
            b = json.loads(r["body"], parse_float=str, parse_int=str, parse_constant=str)
        except Exception:
            continue
        if not isinstance(b, dict) or "data" not in b: continue
        d = b["data"]
        if isinstance(d, list) and arrays:
            for i, a in enumerate(d):
                if isinstance(a, dict): out.append((r["seq"], r["observed_at"], i, a))
        elif isinstance(d, dict) and objects:
            out.append((r["seq"], r["observed_at"], 0, d))
    return out

def parse_num(s, p, sc):
    if s is None or s == "": return None, False
    try:
        d = Decimal(s.strip())
        if not d.is_finite(): return None, True
        q = d.quantize(Decimal(1).scaleb(-sc), rounding=ROUND_HALF_UP)
        if abs(q) >= Decimal(10) ** (p - sc): return None, True
        return q, False
    except Exception:
        return None, True

def parse_rank(s):
    if s is None or s == "": return None, False
    t = s.strip()
    try:
        if t.lstrip("+-").isdigit():
            v = int(t)
            if -2**31 <= v < 2**31: return v, False
        return None, True
    except Exception:
        return None, True

def typed(el):
    seq, obs, pos, a = el
    raw = {f: text(a.get(f)) for f in FIELDS}
    bad_num = False
    row = {"seq": seq, "observed_at": obs, "pos": pos}
    for f in FIELDS:
        v = raw[f]
        col = {"maxSupply":"max_supply","marketCapUsd":"market_cap_usd","volumeUsd24Hr":"volume_usd_24hr","priceUsd":"price_usd","changePercent24Hr":"change_percent_24hr","vwap24Hr":"vwap_24hr"}.get(f, f)
        if f in NUM:
            x, bad = parse_num(v, *NUM[f]); bad_num |= bad; row[col] = x
        elif f == "rank":
            x, bad = parse_rank(v); row["_bad_rank"] = bad; row[col] = x
        else:
            row[col] = None if v == "" else v
    row["_bad_number"] = bad_num
    return row

def reason(r):
    if r["id"] is None: return "null_id"
    if r["symbol"] is None: return "null_symbol"
    if r["name"] is None: return "null_name"
    if r["price_usd"] is None: return "null_price"
    if len(r["id"]) > 50: return "id_too_long"
    if len(r["symbol"]) > 20: return "symbol_too_long"
    if len(r["name"]) > 100: return "name_too_long"
    if r["explorer"] is not None and len(r["explorer"]) > 255: return "explorer_too_long"
    if r["_bad_rank"]: return "bad_rank"
    if r["_bad_number"]: return "bad_number"
    return None


COLUMNS = ["seq", "observed_at", "pos", "id", "rank", "symbol", "name", "supply", "max_supply",
           "market_cap_usd", "volume_usd_24hr", "price_usd", "change_percent_24hr", "vwap_24hr",
           "explorer"]


def validated(rows):
    return [tuple(t[c] for c in COLUMNS) + (reason(t),) for t in (typed(e) for e in elements(rows))]


def accepted(rows):
    return [t for t in (typed(e) for e in elements(rows)) if reason(t) is None]


def latest_by(ticks, key):
    out = {}
    for t in ticks:
        k = key(t)
        if k not in out or (t["observed_at"], t["seq"], t["pos"]) > \
                (out[k]["observed_at"], out[k]["seq"], out[k]["pos"]):
            out[k] = t
    return out


def upsert(stored, ticks):
    """stored: dict id -> row dict of the current-state table."""
    state = {k: tuple(v.values()) for k, v in stored.items()}
    for i, t in latest_by(ticks, lambda t: t["id"]).items():
        s = stored.get(i)
        if s is None or s["created_at"] is None or not (s["created_at"] > t["observed_at"]):
            state[i] = tuple(t[c] for c in COLUMNS[3:]) + (t["observed_at"],)
    return list(state.values())
