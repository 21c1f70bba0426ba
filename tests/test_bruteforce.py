"""Jobs without SQL against plain-Python recomputations over the sf0.01 files."""

import gzip
import json
from collections import Counter, defaultdict

import pytest

import bruteforce as B
from logferry.plans import  decoding, estimates, mirror_jobs


@pytest.fixture(scope="module")
def log(sf001):
    return B.distinct_log(sf001)


@pytest.fixture(scope="module")
def conf(sf001):
    return B.settings(sf001)


@pytest.fixture(scope="module")
def hub(sf001):
    return B.rows(sf001, "hub_events")


def _gzip_topics(conf):
    return {t for t, s in conf.items() if B.codec(s) == "gzip"}


def test_typed_decode_strings(spark, sf001, log):
    got = {(r.topic, r.partition, r.offset): (r.key_text, r.value_text, r.valid_utf8)
           for r in decoding.typed_decode_strings(spark, sf001).collect()}
    exp = {}
    for k, r in log.items():
        if r["topic"] == "audit_log":
            v = r["value"]
            ok = True if v is None else B.text(v).encode("utf-8") == v
            exp[k] = (B.text(r["key"]), B.text(v), ok)
    assert got == exp


def test_invalid_text_records(spark, sf001, log, conf):
    got = {(r.topic, r.partition, r.offset): (r.value_bytes, r.problem) for r in decoding.invalid_text_records(spark, sf001).collect()}
    exp = {}
    for k, r in log.items():
        s = conf.get(r["topic"])
        if s is None or s["value_format"] not in ("string", "json") or r["value"] is None:
            continue
        v = r["value"]
        try:
            v.decode("utf-8")
            utf8 = True
        except UnicodeDecodeError:
            utf8 = False
        if not utf8:
            exp[k] = (len(v), "bad_utf8")
        elif s["value_format"] == "json" and not B.strict_json(v):
            exp[k] = (len(v), "bad_json")
    assert got == exp


def test_header_properties_adapter(spark, sf001, log):
    got = {(r.topic, r.partition, r.offset): (r.body, r.properties) for r in decoding.header_properties_adapter(spark, sf001).collect()}
    exp = {k: (r["value"], B.header_props(r["headers"])) for k, r in log.items() if r["topic"] in ("clickstream", "payments.v2")}
    assert got == exp


def test_json_envelope(spark, sf001, log):
    got = {(r.topic, r.partition, r.offset): json.loads(r.body) for r in decoding.json_envelope(spark, sf001).collect()}
    exp = {k: {"key": B.text(r["key"]), "value": B.text(r["value"])} for k, r in log.items() if r["topic"] in ("clickstream", "audit_log")}
    assert got == exp
    sample = decoding.json_envelope(spark, sf001).first().body
    assert list(json.loads(sample)) == ["key", "value"] and not sample.startswith(b"\xef\xbb\xbf")


def _packed_expectation(events, lim_of):
    by_part = defaultdict(list)
    for (t, p, o), s in events.items():
        by_part[(t, p)].append((o, s))
    exp = {}
    for (t, p), so in by_part.items():
        so.sort()
        for (o, s), b in zip(so, B.next_fit([s for _, s in so], lim_of(t))):
            exp[(t, p, o)] = (s, b, s > lim_of(t))
    return exp


def test_deliver_broker_records(spark, sf001, log):
    got = mirror_jobs.deliver_broker_records(spark, sf001).collect()
    src = [r for r in log.values() if r["topic"] in ("clickstream", "payments.v2")]
    assert Counter(r.value for r in got) == Counter(r["value"] for r in src)
    assert all(r.topic == "mirror.all" and r.key is None for r in got)
    exp_headers = Counter(tuple(sorted((k, v.encode()) for k, v in B.header_props(r["headers"]).items())) for r in src)
    assert Counter(tuple(sorted((h.key, h.value) for h in r.headers)) for r in got) == exp_headers


def test_mirror_json_envelope(spark, sf001, log, conf):
    topics = {t for t, s in conf.items() if s["mirror_enabled"] and s["compression"] is None}
    got = {(r.topic, r.partition, r.offset): json.loads(r.body) for r in mirror_jobs.mirror_json_envelope(spark, sf001).collect()}
    exp = {k: {"key": B.text(r["key"]), "value": B.text(r["value"])} for k, r in log.items() if r["topic"] in topics}
    assert got == exp


def test_mirror_stream_gzip(spark, sf001, log, conf):
    topics = {t for t, s in conf.items() if s["mirror_enabled"] and B.codec(s) == "gzip"}
    rows = mirror_jobs.mirror_stream_gzip(spark, sf001).collect()
    sent = {(r.topic, r.partition, r.offset) for r in rows}
    for r in rows:
        assert gzip.decompress(r.body) == log[(r.topic, r.partition, r.offset)]["value"]
    expected_sent = {k for k, r in log.items() if r["topic"] in topics and len(B.gz(r["value"])) <= B.limit(conf[r["topic"]])}
    assert sent == expected_sent
    by_batch = defaultdict(list)
    for r in rows:
        by_batch[(r.epoch, r.topic, r.partition, r.batch_no)].append(len(r.body))
    assert all(sum(v) <= 262144 or len(v) == 1 for v in by_batch.values())


def test_approx_estimates_within_tolerance(spark, sf001, log):
    per = defaultdict(set)
    for r in log.values():
        if r["key"] is not None and r["timestamp"].timestamp() >= 0:
            per[(r["topic"], r["timestamp"].date())].add(r["key"])
    for r in estimates.approx_distinct_keys(spark, sf001).collect():
        true = len(per[(r.topic, r.day)])
        assert (r.approx_keys == true) if true < 100 else abs(r.approx_keys - true) <= 0.05 * true
    sizes = defaultdict(list)
    for r in log.values():
        if r["value"] is not None:
            sizes[r["topic"]].append(len(r["value"]))
    for r in estimates.approx_value_size_quantiles(spark, sf001).collect():
        s = sorted(sizes[r.topic])
        n = len(s)
        assert r.n == n and r.max_bytes == s[-1]
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in s if x < est)
            hi = sum(1 for x in s if x <= est)
            assert est in s and lo - 0.01 * n <= q * n <= hi + 0.01 * n
    keyed = defaultdict(Counter)
    for r in log.values():
        if r["key"] is not None:
            keyed[r["topic"]][r["key"]] += 1
    got = {(r.topic, r.key): r.est_records for r in estimates.approx_heavy_keys(spark, sf001).collect()}
    for t, c in keyed.items():
        total = sum(c.values())
        for k, n in c.items():
            if n >= 0.015 * total:
                assert abs(got[(t, k)] - n) <= 0.005 * total
            if n < 0.005 * total:
                assert (t, k) not in got
    exact = defaultdict(lambda: [0, 0])
    for r in log.values():
        if r["value"] is not None:
            exact[r["topic"]][0] += len(B.gz(r["value"]))
            exact[r["topic"]][1] += len(r["value"])
    for r in estimates.approx_compression_ratio(spark, sf001).collect():
        g, raw = exact[r.topic]
        n_values = len(sizes[r.topic])
        tol = 0.10 if n_values >= 1000 else 0.01
        assert abs(r.est_ratio - g / raw) <= tol * (g / raw)


def test_two_stage_top_k_with_few_buckets(spark, sf001):
    from compare import diff, duck
    from logferry.plans import monitoring

    for buckets in (1, 3):
        assert diff(monitoring.hot_keys_topk(spark, sf001, buckets=buckets), duck(sf001), monitoring.HOT_KEYS_TOPK_SQL) is None


def test_sketch_estimates_without_exact_recount(spark, data_root_sf01_and_sf1):
    for data_dir in data_root_sf01_and_sf1:
        log = B.distinct_log(data_dir)
        per = defaultdict(set)
        for r in log.values():
            if r["key"] is not None and r["timestamp"].timestamp() >= 0:
                per[(r["topic"], r["timestamp"].date())].add(r["key"])
        got = {(r.topic, r.day): r.approx_keys for r in estimates.approx_distinct_keys(spark, data_dir, exact_below=0).collect()}
        assert set(got) == set(per)
        for k, keys in per.items():
            assert abs(got[k] - len(keys)) <= max(0.05 * len(keys), 2)
