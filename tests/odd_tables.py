"""Generate a complete data directory of edge-case rows. All texts, messages and log lines are synthetic test data."""

import hashlib
import json
import math
import random
from datetime import timedelta, timezone

from moodmill.functions.labels import CLASS_NAMES
from tests.support import at, write_parquet_file

NAN, INF = math.nan, math.inf
WORDS = ["glum", "sunny", "dear", "cross", "eek", "wow", "so", "very", "not", "42"]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "\u00a0\u3000\x1c\x85",
    "\u200b",
    "!!!",
    "abc",
    "abcd",
    "a b c d",
    "\n\n\n\n",
    "\tso\x0bglum\r\nvery ",
    "HTTP://X.EXAMPLE wow",
    "xhttpd so http very",
    'Caf\u00e9 "dear" \\ don\'t \U0001f642\x00',
    "\u0130so \u212aeek \u4e2d\u6587 \u0441\u043e\u043d so_very [CLS] ##s",
    "s" * 100 + " " + "s" * 101,
    "so so so so",
    " ".join(WORDS * 40),
]
# Deliberately corrupted messages.
EDGE_CASE_MESSAGES = [
    None,
    b"",
    b"oops",
    b"null",
    b"{}",
    b'[{"text": "so glum", "label": 0}]',
    b'{"text": "so glum", "label": 0',
    b'{"text": "so glum", "label": "0"}',
    b'{"text": "so glum", "label": 1.0}',
    b'{"text": "so glum", "label": 4294967296}',
    b'{"Text": "so glum", "label": 0}',
    b'{"text": 1042, "label": -1}',
    b'{"text": true, "label": 2}',
    b'{"text": {"so": ["wow", 1]}, "label": 5}',
    b'{"label": 3, "meta": {"text": "x"}, "text": "very cross"}',
    b'{"text": "s\xe9 sunny", "label": 1}',
    b"\xfe\x01\x9c",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-03-02",
    "2025-03-02T10:00:00",
    "2025-02-30T10:00:00Z",
    "2025-03-02t23:59:59.5z",
]
EDGE_CASE_TIMESTAMPS += [
    "2025-02-28T23:59:60Z",
    "2025-03-02T10:00:00+19:00",
    "2025-03-01T10:00:00-23:59",
]
EDGE_CASE_LOGITS = [
    None,
    [],
    [1.0] * 5,
    [1.0] * 7,
    [1.0] * 6,
    [900.0, 0, 0, 0, 0, -900.0],
] + [[0.5, invalid_value, 0, 0, 0, 0] for invalid_value in (None, NAN, INF, -INF)]


def _generate_text(rng, label):
    return " ".join(
        WORDS[label % 6] if rng.random() < 0.4 else rng.choice(WORDS)
        for _ in range(rng.randint(1, 8))
    )


def _generate_posts(rng):
    labelled_texts = [
        (text, label) for text in EDGE_CASE_TEXTS for label in (None, 1, 9)
    ]
    labelled_texts += [("very sunny", rng.choice([1, 2])) for _ in range(90)]
    labelled_texts += [
        (_generate_text(rng, label), label)
        for label in rng.choices([-1, 0, 1, 2, 3, 4, 5], k=170)
    ]
    splits = ["train", "train", "train", "test", "validation", "Train"]
    return [
        (i * 2**33 - 2**40, rng.choice(splits), *post)
        for i, post in enumerate(labelled_texts)
    ]


def _generate_messages(rng, posts):
    values = EDGE_CASE_MESSAGES + [
        json.dumps({"text": p[2], "label": p[3]}).encode()
        for p in rng.choices(posts, k=150)
    ]
    offsets = {0: 2**20 - 5, 1: -3, 7: 2**40}
    rows = []
    for value in values:
        partition = rng.choice([0, 0, 0, 1, 7])
        offsets[partition] += rng.choice([1, 1, 1, 1, 2, 2**21])
        rows.append(
            (offsets[partition], partition, at(rng.uniform(0, 4 * 3600)), value)
        )
    return rows


def _requests(rng):
    texts = (
        EDGE_CASE_TEXTS
        + ["Very sunny!"] * 40
        + [_generate_text(rng, rng.choice([0, 0, 3, 4])).title() for _ in range(70)]
    )
    rows = [
        (i * 7, at(rng.choice([0, 3600, 86400, rng.uniform(0, 3 * 86400)])), text)
        for i, text in enumerate(texts)
    ]
    return rows + rows[:30] + rows[20:21] * 60


def _generate_prediction_log(rng, posts):
    hashes = [
        hashlib.sha256(text.encode()).hexdigest()[:16]
        for _, _, text, _ in posts
        if text
    ] + [None, ""] * 9
    tz = timezone(timedelta(hours=-9, minutes=-30))
    rows = []
    for i in range(3600):
        day = (
            rng.choice([0, 1, 11])
            if rng.random() < 0.03
            else [0, 1, 1, 1, 5, 8, 9, 11, 11][i // 400]
        )
        event_time = at(rng.choice([0, rng.uniform(0, 86400)]), days=day)
        ts = (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.03
            else rng.choice([event_time, event_time.astimezone(tz)]).isoformat()
        )
        label_id = rng.choice([0, 1, 1, 1, 2, 2, 3, 4, 5, 9, None] + [7] * (day == 9))
        label = rng.choice([None, "unknown", "Joy", *CLASS_NAMES])
        latency = rng.choice(
            [
                None,
                NAN,
                INF,
                -0.0,
                0.0,
                20.0,
                20.0,
                *(rng.gauss(20 + day, 15) for _ in range(6)),
            ]
        )
        rows.append((i * 5000 - 9000, ts, rng.choice(hashes), label, label_id, latency))
    return rows


def _generate_api_calls(rng):
    rows = []
    for i in range(400):
        seconds = 86400 + rng.choice(
            [15 * rng.randint(-90, 90), rng.uniform(-1500, 1500)]
        )
        statuses = (
            [200, 200, 500, None, 422, 99, 600]
            if abs(seconds - 86400) < 500
            else [200] * 9 + [299, 307]
        )
        delay = rng.choice([0, 0, 1, 600, 600.000001, 90000, -5])
        handler = rng.choice(
            ["/predict"] * 9 + ["/Predict", "/predict/", None, "unknown"]
        )
        duration = rng.choice([None, NAN, -INF, -1.0, 0.1, 0.5, 1.0, 3.0, rng.random()])
        rows.append(
            (
                i,
                at(seconds),
                at(seconds + delay),
                rng.choice("aab"),
                handler,
                rng.choice(statuses),
                duration,
            )
        )
    return rows + rows[:50] + rows[:1] * 200


def _generate_metric_samples(rng):
    series = [("up", "", "", "", ""), ("up", "/x", "", "", "")]
    series += [
        ("http_requests_total", h, s, "", "")
        for h in ("/predict", "/x")
        for s in ("2xx", "2x", "5xx")
    ]
    series += [
        ("http_request_duration_seconds_bucket", "/predict", "", le, "")
        for le in ("0.1", "1.0", "9", "+Inf")
    ]
    series += [
        ("predictions_by_label_total", "", "", "", label)
        for label in ("joy", "Joy", "")
    ]
    rows = []
    for instance in "ab":
        for series_key in series:
            seconds, count = 86400 - 4000, 0.0
            for _ in range(40):
                seconds += rng.choice([15, 15, 15, 0.001, 14.999, 300, 1500])
                count = rng.choice([count, count + 3, count + 0.5, count + 9, 0.0, 1.0])
                value = (
                    rng.choice([0.0, 0.0, 1.0, 2.0]) if series_key[0] == "up" else count
                )
                rows.append(
                    (
                        at(seconds),
                        instance,
                        *series_key,
                        rng.choice([value] * 12 + [None, NAN, INF]),
                    )
                )
    return rows + rows[::7] + rows[100:101] * 500


def _generate_logits(rng, posts):
    rows = []
    for run_id, epoch in [(1, 1), (1, 2), (2, 1), (5, 3)]:
        for post_id, _, _, label in rng.sample(posts, 200) + [(123, None, None, 0)]:
            logits = [
                rng.randint(-3, 3) / 2 + 2 * (k == label) - 9 * (k == run_id)
                for k in range(6)
            ]
            rows.append(
                (
                    post_id,
                    run_id,
                    epoch,
                    label,
                    rng.choice(EDGE_CASE_LOGITS) if rng.random() < 0.15 else logits,
                )
            )
    return rows + rows[::9] + [(123, 2, 2, 0, None)]


def _generate_model_tables(rng):
    def generate_weights(n):
        return [rng.gauss(0, 1) for _ in range(n)]

    stages = [
        ("Archived", at(days=1)),
        ("Production", at(days=9)),
        ("Production", at(days=8)),
        ("Staging", None),
    ]
    versions = [
        (10 * model_index + i, name, i + 1, *stage, generate_weights(6))
        for model_index, name in enumerate(["linear", "encoder", "other"])
        for i, stage in enumerate(stages)
    ]
    terms = [
        *WORDS,
        "so so",
        "very sunny",
        "so_very",
        "caf\u00e9",
        "\u4e2d\u6587",
        "keek",
    ]
    tokens = [
        "[SEP]",
        "[UNK]",
        "[PAD]",
        "[CLS]",
        *WORDS[:8],
        "s",
        "##s",
        "##ss",
        "caf",
        "##e",
        "!",
        "#",
        "i",
        "##so",
    ]
    return {
        "model_versions": versions,
        "linear_terms": [
            (i, t, 1 + rng.random(), generate_weights(6))
            for i in range(4)
            for t in rng.sample(terms, 14)
        ],
        "subword_vocab": [
            (2**35 - 3 * i, token, generate_weights(16))
            for i, token in enumerate(tokens)
        ],
        "encoder_units": [
            (10 + i, u, rng.random(), generate_weights(16), generate_weights(6))
            for i in range(4)
            for u in range(i + 2)
        ],
    }


def write_edge_case_tables(data_dir, seed=7):
    rng = random.Random(seed)
    posts = _generate_posts(rng)
    embeddings = [
        [rng.gauss(2 * (k == label), 1) for k in range(32)] for *_, label in posts
    ]
    embeddings[-4:] = [None, [], [0.0] * 31, [NAN] * 32]
    tables = {
        "raw_posts": posts,
        "post_messages": _generate_messages(rng, posts),
        "post_embeddings": [
            (post[0], embedding) for post, embedding in zip(posts, embeddings)
        ],
        "predict_requests": _requests(rng),
        "prediction_log": _generate_prediction_log(rng, posts),
        "request_log": _generate_api_calls(rng),
        "metric_samples": _generate_metric_samples(rng),
        "eval_logits": _generate_logits(rng, posts),
        **_generate_model_tables(rng),
    }
    for name, rows in tables.items():
        write_parquet_file(
            data_dir / f"{name}.parquet", name, rng.sample(rows, len(rows))
        )
    return str(data_dir)
