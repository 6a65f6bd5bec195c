"""Small synthetic input tables covering ties, boundary values, nulls and malformed records."""

import copy
import json
from datetime import UTC, datetime
from random import Random

from tests.building import timestamp_at

RECEIVED_AT = datetime(2025, 5, 1, 12, tzinfo=UTC)

_EDGE_CASE_USERS = ["", " ", "U1", "u1 ", "é", "🙂", "ｚ", "a:b", "x" * 300]

_EDGE_CASE_PROPERTIES = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    "{}",
    '[{"page": "/in-a-list"}]',
    '{"page": "/cut',
    "{'page': '/quotes', 'amount': 1}",
    '{"page": "/a", "amount": 2} and more',
    '{"page": "/a", "amount": 2}{}',
    '{"page": "/raw\ttab"}',
    '{"page": "/a", "plan": tru}',
    '{"page": "/a", "plan": "bad \\q escape"}',
    '{"amount": 3, "plan": {"a": }}',
    '{"nested": {"page": "/deep", "amount": 5}}',
    '{"Page": "/upper", "AMOUNT": 5}',
    ' {"page": " /padded ", "target": "", "plan": "ｚ"}\n',
    '{"page": "}", "plan": "🙂"}',
    '{"page": 404, "target": true, "source": [1, "a"], "plan": {"b": 1, "a": null}}',
    '{"page": null, "amount": null, "": 1, "a.b": 2}',
    '{"pa\\u0067e": "line\\nbreak \\"quoted\\""}',
    '{"page": "converted"}',
    '{"page": "lost"}',
    '{"experiment_id": 7, "variant": false}',
]

_AMOUNTS = [
    9,
    9.1,
    29.99,
    29.99,
    99.0,
    0,
    -29.99,
    "12.5",
    " 7 ",
    "+1e2",
    ".5",
    "5.",
    "9,99",
    "1d",
    "0x10",
    "1_000",
    "NaN",
    "Infinity",
    "1e999",
    "",
    "\t7",
    True,
    [1],
    None,
]

_ARMS = {
    "two_arms": ["control", "treatment"],
    "größe 按钮": [
        "control",
        "treatment",
        "third",
        "control",
        "treatment",
        "Control",
        None,
    ],
    "undefined": ["treatment"] * 9 + ["control"],
    "lone": ["control"],
    None: ["control", "treatment", None],
}


def build() -> dict[str, list[tuple]]:
    rng = Random(7)
    users = [f"u{index}" for index in range(600)] + _EDGE_CASE_USERS
    events = _events(rng, users)
    return {
        "raw_events": events,
        "event_loads": _generate_loads(rng, events),
        "ingest_requests": _generate_requests(rng, events),
        "user_profiles": _generate_profiles(rng, users),
        "experiment_defs": _generate_definitions(),
        "arm_comparisons": _generate_comparisons(rng),
        "summary_documents": _generate_documents(rng),
    }


def _generate_timestamp(rng: Random) -> datetime:
    """Sample from a small set of timestamps to produce ties and exact 30-minute or 7-day gaps."""
    if rng.random() < 0.004:
        return rng.choice(
            [
                datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
                datetime(2099, 1, 1, tzinfo=UTC),
            ]
        )
    return timestamp_at(
        days=rng.choice([0, 0, 0, 7, 8, 45]),
        minutes=rng.choice([0, 0, 30, 60, 75]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _generate_properties(rng: Random, event_type: str) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(_EDGE_CASE_PROPERTIES)
    experiment = rng.choice(list(_ARMS))
    properties_by_type = {
        "page_view": {"page": f"/{int(rng.paretovariate(0.9)) % 40}"},
        "click": {"target": rng.choice("abc")},
        "signup": {"source": rng.choice(["web", "web", "app"])},
        "purchase": {
            "plan": rng.choice(["pro", "solo", None]),
            "amount": rng.choice(_AMOUNTS),
        },
    }
    assignment = {"experiment_id": experiment, "variant": rng.choice(_ARMS[experiment])}
    return json.dumps(properties_by_type.get(event_type, assignment))


def _events(rng: Random, users: list[str]) -> list[tuple]:
    type_weights = {
        "page_view": 25,
        "experiment_assignment": 45,
        "click": 10,
        "signup": 8,
        "purchase": 7,
        "custom": 2,
        "Purchase": 1,
        "signup ": 1,
        "": 1,
    }
    rows = []
    for index in rng.sample(range(9000), 9000):
        (event_type,) = rng.choices(list(type_weights), type_weights.values())
        user = "anonymous" if rng.random() < 1 / 3 else rng.choice(users)
        ingested_at = (
            None
            if rng.random() < 0.02
            else timestamp_at(days=rng.choice([1, 38]), hours=1)
        )
        rows.append(
            (
                f"id{index}",
                user,
                event_type,
                _generate_timestamp(rng),
                _generate_properties(rng, event_type),
                ingested_at,
            )
        )
    return rows


def _generate_loads(rng: Random, events: list[tuple]) -> list[tuple]:
    rows = []
    for arrival_order in rng.sample(range(900), 900):
        row = list(rng.choice(events[:400])[:5])
        row[0] = rng.choice([row[0], "copied", f"new{rng.randrange(300)}"])
        if rng.random() < 0.2:
            row[rng.randrange(5)] = None
        rows.append((arrival_order, rng.choice([1, 1, 2, arrival_order]), *row))
    return rows


def _generate_profiles(rng: Random, users: list[str]) -> list[tuple]:
    return [
        (
            user,
            None,
            rng.choice(["NA", "NA", "na", "", None]),
            rng.choice(["phone", "phone", "desktop", " phone", None]),
            rng.choice(["ads", "ads", "", "null", None]),
        )
        for user in [*users[40:], "never seen"]
    ]


def _generate_definitions() -> list[tuple]:
    variants = {
        "two_arms": [("control", 0.5), ("treatment", 0.5)],
        "größe 按钮": [
            ("treatment", 0.3),
            ("control", 0.3),
            ("third", 0.3),
            ("unused", 0.1),
        ],
        "lone": [("control", 1.0), ("treatment", 0.0)],
        "it's ${odd}\\": [("a", 0.7), ("b", -0.4), ("c", 0.2), ("d", 0.5)],
        "starts_below_zero": [("a", -0.5), ("A", 1.5)],
        "just_under": [("a", 0.4996), ("b", 0.4996), ("spare", 0.0)],
        "too_light": [("a", 0.499), ("b", 0.499)],
        "not_a_number": [("a", float("nan")), ("b", 1.0)],
        "one_arm": [("a", 1.0)],
        "twins": [("a", 0.5), ("a", 0.5)],
        "no_name": [("a", 0.5), (None, 0.5)],
        "no_weight": [("a", 1.0), ("b", None)],
        "no_element": [("a", 0.5), ("b", 0.5), None],
        "no_arms": [],
        "no_list": None,
    }
    targets = {"two_arms": "experiment_assignment", "lone": "signup"}
    return [(name, None, targets.get(name), arms) for name, arms in variants.items()]


def _generate_comparisons(rng: Random) -> list[tuple]:
    def generate_arm_counts() -> tuple:
        n_users = rng.choice(
            [0, 1, 99, 100, 997, 20_011, 20_011, 5_000_000_029, -1, None]
        )
        typical_conversions = (
            None if n_users is None else int(n_users * rng.gauss(0.1, 0.01))
        )
        return n_users, rng.choice(
            [typical_conversions] * 8 + [0, n_users, 10**10, -1, None]
        )

    confidence_levels = [
        None,
        None,
        None,
        0.5,
        0.9,
        0.975,
        0.99,
        0.9999,
        0.0,
        1.0,
        95.0,
        float("nan"),
    ]
    min_sample_sizes = [None, None, None, 1, 100, 1000, 0, -5]
    return [
        (
            comparison_id,
            None,
            *generate_arm_counts(),
            *generate_arm_counts(),
            rng.choice(confidence_levels),
            rng.choice(min_sample_sizes),
        )
        for comparison_id in range(900)
    ]


def _generate_requests(rng: Random, events: list[tuple]) -> list[tuple]:
    valid_values = {
        "event_id": [
            "copied",
            "",
            events[0][0],
            *(f"sent{index}" for index in range(60)),
        ],
        "timestamp": [
            "2025-04-30",
            "2025-04-30 08:15",
            "2025-05-01T12:00:00Z",
            1_700_000_000,
            "2025-05-01T17:45+05:45",
            1_700_000_000_123,
            1_700_000_000.25,
            0,
        ],
        "properties": [
            {},
            {"plan": "pro", "amount": 99.0},
            {"z": {"y": [1, None]}, "a": "é\n"},
            {"experiment_id": "two_arms", "variant": "control"},
        ],
        "user_id": ["u1", " u2\n", "\N{NO-BREAK SPACE}u3\x1f", "anonymous"],
        "event_type": ["page_view", "purchase", "experiment_assignment", "custom"],
    }
    invalid_values = {
        "event_id": [None, 7, ["x"]],
        "timestamp": [
            None,
            "",
            "2025",
            "2025-02-30",
            "2025-05-01T12:00:00.000001Z",
            True,
            1e30,
        ],
        "properties": [None, "{}", [], 0],
        "user_id": [None, "", " \t", 7],
        "event_type": [None, "Purchase", "", 1],
    }

    def generate_payload() -> object:
        if rng.random() < 0.02:
            return rng.choice([None, 7, '{"user_id": "u1", "event_type": "click"}', []])
        payload = {key: rng.choice(values) for key, values in valid_values.items()}
        for key in ("event_id", "timestamp", "properties"):
            if rng.random() < 0.2:
                del payload[key]
        while rng.random() < 0.15:
            key = rng.choice(list(invalid_values))
            payload[key] = rng.choice(invalid_values[key])
        return payload

    minimal_event = {"user_id": "u1", "event_type": "click"}
    requests = [("/ingest/single", json.dumps(generate_payload())) for _ in range(80)]
    requests += [
        (
            "/ingest",
            json.dumps(
                {"events": [generate_payload() for _ in range(size % 5)]}, indent=1
            ),
        )
        for size in range(120)
    ]
    requests += [
        ("/ingest", json.dumps({"events": [minimal_event] * size}))
        for size in (1000, 1001)
    ]
    edge_case_bodies = [
        None,
        "",
        "[]",
        "{}",
        '{"events": null}',
        '{"events": {}}',
        '{"events": [{"user_id"',
        json.dumps({"events": json.dumps([minimal_event])}),
        json.dumps([minimal_event]),
        str(minimal_event),
        json.dumps(minimal_event),
        json.dumps({"events": [minimal_event], **minimal_event}) + " x",
    ]
    requests += [
        (endpoint, body)
        for body in edge_case_bodies
        for endpoint in ("/ingest", "/ingest/single", "/other")
    ]
    rows = [
        (request_id, RECEIVED_AT.replace(second=rng.randrange(3)), *request)
        for request_id, request in enumerate(requests)
    ]
    return rows + rng.sample(rows, 30)


def make_valid_document() -> dict:
    """Return a summary document that passes all validation rules."""
    users_by_step = {"page_view": 80, "signup": 20, "purchase": 20}
    return {
        "funnel": [
            {
                "step": step,
                "step_order": 1,
                "users": users,
                "conversion_rate_pct": users / 0.8,
            }
            for step, users in users_by_step.items()
        ],
        "event_summary": [
            {"event_type": step, "count": users}
            for step, users in users_by_step.items()
        ],
        "experiments": [
            {
                "experiment_id": name,
                "variants": [
                    {
                        "name": variant,
                        "users": 40,
                        "conversions": 10,
                        "conversion_rate": 0.25,
                    }
                    for variant in ("control", "treatment")
                ],
                "analysis": {
                    "absolute_uplift": 0.0,
                    "relative_uplift": 0.0,
                    "p_value": 1,
                    "ci_lower": 0.0,
                    "ci_upper": 0.0,
                    "is_significant": False,
                    "decision": "SHIP",
                    "reason": None,
                },
            }
            for name in ("first", "second")
        ],
    }


def _corrupt_value(rng: Random, node: dict | list) -> None:
    """Remove or replace one randomly chosen value nested in ``node``, in place."""
    key = rng.choice(list(node) if isinstance(node, dict) else range(len(node)))
    if node[key] and isinstance(node[key], dict | list) and rng.random() < 0.85:
        _corrupt_value(rng, node[key])
    elif rng.random() < 0.3:
        del node[key]
    else:
        node[key] = rng.choice(
            [None, None, 0, -1, 101, 1.5, "0", "500", "ship", True, [], {}]
        )


def _generate_documents(rng: Random) -> list[tuple]:
    valid_json = json.dumps(make_valid_document())
    single_quoted = str(make_valid_document())
    bodies = [
        None,
        "",
        "[]",
        "null",
        "{}",
        valid_json[:-9],
        valid_json + "}",
        f"[{valid_json}]",
        single_quoted,
    ]
    for _ in range(700):
        document = make_valid_document()
        for experiment in document["experiments"]:
            experiment["analysis"]["decision"] = rng.choice(
                ["SHIP", "SHIP", "INCONCLUSIVE"]
            )
        document["experiments"] += copy.deepcopy(
            document["experiments"][: rng.randrange(2)]
        )
        for _ in range(rng.randrange(3)):
            _corrupt_value(rng, document)
        bodies.append(json.dumps(document, indent=rng.choice([None, 2])))
    sites = ["a", "a", "A", None]
    timestamps = [timestamp_at(), timestamp_at(days=1), None]
    return [
        (document_id, rng.choice(sites), rng.choice(timestamps), body)
        for document_id, body in enumerate(bodies)
    ]
