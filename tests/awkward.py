"""A small edge-case dataset for the tests. All data, including the corrupted text, is synthetic."""

import json
import random
import re

import pyarrow.parquet as pq

from tests.samples import (
    REPORT_XSD,
    START,
    arrow_table,
    time_at,
    element,
    envelope,
    leg,
    nest_in_path,
    party,
    raw_row,
    record,
    report,
)
from tradeloom.sources.dataset import TABLE_SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

TIMESTAMP_STRINGS = [
    "2025-03-10T09:00:00",
    " 2025-03-10T23:30:00.5-05:30 ",
    "2025-03-10T09:00:00.123456+23:59",
    "2025-03-10T09:00:00-00:30",
    "1969-12-31T23:59:59.9995Z",
    "1500-01-01T00:00:00Z",
    "2027-01-02T00:00:00Z",
    "2025-03-10T09:00:00.1234567Z",
    "2025-02-30T09:00:00Z",
    "2025-03-10T24:00:00Z",
    "2025-03-10T09:00:60Z",
    "2025-03-10T09:00:00+24:00",
    "2025-03-10 09:00:00",
    "2025-03-10T09:00:00Z\u2028",
    "0000-01-01T00:00:00Z",
    "",
    None,
]
NUMBER_STRINGS = [
    "500",
    "-0.50",
    "-0",
    " 007.1 ",
    "1,000",
    "2.5e6",
    "1.",
    ".5",
    "+1",
    "1.234",
]
NUMBER_STRINGS += ["٣", "", None]
NUMBER_STRINGS += ["9" * 15 + ".99", "9" * 16, "99.99999999"]
FIELD_CONTENTS = [
    None,
    "",
    " \t",
    " 007 ",
    "one<em>two</em>three",
    "<em/>after",
    "\xa0wide\xa0",
]
PORTFOLIOS = ["FUND-A", "fund-a", "LOOP1", "TAIL", "MIRROR", "DEEP0", "DEEP9", None]
TEXTS = [
    "",
    " ",
    " padded\t",
    "a\r\nb\rc\n",
    "<&>]]>\"'",
    "007",
    "null",
    "é𝒵\uff5e",
    "\uff5e",
    "𝒵",
]
TEXTS += ["\x00\x0b\ufffe", "bell\x07", "../up", "a/b=c%20", "FUND", "fund"]
TEXTS += ["\x85\u2028", "x" * 3000]


def with_namespace_prefix(document):
    """Return the document with its default namespace bound to a prefix."""
    return re.sub(r"<(/?)(?=\w)", r"<\1r:", document).replace("xmlns=", "xmlns:r=")


def _malformed_documents():
    valid_xml = report("BROKEN")
    yield from (
        None,
        "",
        " ",
        "no markup",
        valid_xml[:-9],
        valid_xml + "tail",
        valid_xml + "<second/>",
    )
    yield ' <?xml version="1.0"?>' + valid_xml
    yield '<!DOCTYPE eventActivityReport [<!ENTITY a "b">]>' + valid_xml
    yield from (
        report("&unknown;"),
        report("&#1;"),
        report(extra="<u:undeclared u:a='1'/>"),
    )
    yield from ("<a/>", "<a>text</a>", "<eventActivityReport/>")
    yield "<a id='1' href=' 1'><a id='1'/></a>"
    yield from (report(namespace=None), report(namespace="urn:example:confirmation"))
    yield report("OLD", namespace="urn:example:reporting-old", party1=" FUND-A ")
    yield report("OLD", namespace="urn:example:reporting-old", uti=None)
    yield valid_xml.replace("eventActivityReport", "positionNotice")
    for body in (
        "",
        "<party/>",
        "<party>text</party>",
        party("party1", "LONE"),
        "<header/>",
    ):
        yield element("eventActivityReport", body, xmlns="urn:example:reporting")


def _equivalent_documents():
    base_xml = report("SAME")
    yield from (
        base_xml,
        base_xml,
        with_namespace_prefix(base_xml),
        base_xml.replace('"', "'"),
        "\ufeff" + base_xml,
    )
    yield base_xml.replace("><", ">\r\n\t<")
    yield '<?xml version="1.0" encoding="UTF-16"?><?style sheet?>' + base_xml + "<!-- end -->\n"
    yield base_xml.replace(
        ">SAME<", ">S<!-- <!DOCTYPE x> --><![CDATA[A]]>&#77;<?skip this?>E<"
    )
    yield '<?xml version="1.0" encoding="ISO-8859-1"?>' + report(
        "SAME", party1="Crédit 𝒵"
    )


def _edge_case_reports():
    yield from (
        report(f"TIME{n}", created=timestamp)
        for n, timestamp in enumerate(TIMESTAMP_STRINGS)
    )
    for n, number in enumerate(NUMBER_STRINGS):
        yield report("AMOUNT", n, legs=leg(notional=number, rate=number) + leg())
        yield report(f"SEQUENCE{n}", number)
    for name in (
        "trade_id",
        "uti",
        "party1",
        "broker",
        "venue",
        "sender",
        "message_id",
        "event",
    ):
        for text in FIELD_CONTENTS:
            yield report(**{"trade_id": f"{name}-{len(text or '')}", name: text})
    extras = [
        party("party1", "AAA"),
        party("party1", "ZZZ") + party("agent", " first ") + party("agent", ""),
        party("usi", "OVERWRITES") + party("trade_date", "") + party("", "NAMELESS"),
        party("PARTY1", "UPPER") + party("a.b['c']?", "DOTTED"),
        party(None, "NO-ROLE"),
        '<party id="party2"/>',
        '<party id="party2"><partyName> Name </partyName><partyId>PLAIN</partyId></party>',
        '<party id="party2"><!-- note --><x:code xmlns:x="urn:other">FOREIGN</x:code></party>',
        '<party id="party2"><partyId s="1">TWO</partyId><partyId s="2">CODES</partyId></party>',
        '<Party id="party1"><partyId s="1">CASE</partyId></Party>',
        '<party xmlns="urn:other" id="party1"><partyId s="1">OTHER</partyId></party>',
        "<header><sendTo/><sendTo>LAST</sendTo></header><sequenceNumber>9</sequenceNumber>",
        '<x xmlns:p="urn:p" xml:lang="en" a=" 1\n" p:a="&#10;" xmlnsish="">q"\\\t\x7f</x>',
    ]
    yield from (report(f"EXTRA{n}", extra=extra) for n, extra in enumerate(extras))
    party_without_code = '<party id="party1"><partyName/></party>'
    yield report("LATE-CODE", party1=None, extra=party_without_code + extras[0])
    yield report(
        "NOTE", header_extra='<note>a<em>b</em> c</note><execution electronic="true"/>'
    )
    yield report(
        "FLAG", header_extra='<execution electronic="TRUE"/>', deal_date="2025-3-1"
    )
    yield report("NO-LEGS", legs="")
    yield report(
        "LINKS", legs=leg("nobody", None) + leg("party1", "party1") + leg(currency=None)
    )
    steps = [
        ("2027-01-01", "3"),
        ("2026-01-01", "5"),
        (" 2027-01-01 ", "2"),
        ("2027-01-01", "x"),
    ]
    steps += [("2026-02-30", "1"), (None, "1"), ("2031-01-01", "-1")]
    yield report(
        "STEPS", legs=leg(steps=steps) + leg(notional="x", end=None, steps=steps)
    )
    body = nest_in_path("supervisorRegistration/supervisoryBody", "Board")
    regimes = ["<name> R </name>" + body * 2, "<name/>", body.replace("Board", " ")]
    regimes.append("<name>R</name>")
    yield report(
        "DUTIES", regimes="".join(element("reportingRegime", text) for text in regimes)
    )


def _boundary_reports():
    for n, seconds in enumerate((0, 600, 1200.000001, 3000.000001, 4800.000002)):
        yield report(f"EDGE{n}", created=time_at(seconds), party1="EDGES")
        yield report(
            f"EDGE{n}",
            2,
            created=time_at(4200 + n * 0.000001 - 0.000001),
            event="Decided",
        )
    yield from (
        report(f"CHAIN{n * 37 % 71}", prior=f"CHAIN{(n + 1) * 37 % 71}")
        for n in range(70)
    )
    yield from (report(f"RING{n}", prior=f"RING{(n + 1) % 3}") for n in range(5))
    yield report("SELF", prior="SELF", ticket="SHARED")
    yield report("PACKED", package="SHARED")


def _random_reports(rng, count):
    for _ in range(count):
        leg_xml = leg(
            notional=rng.choice(["100", "100.00", "2500.50", "-7", None]),
            currency=rng.choice(["EUR", "EUR", "eur", "USD", None]),
            end=rng.choice(["2026-03-12", "2035-03-12", "2020-01-01"]),
            rate=rng.choice(["0.01", "0.011", "0.012", None]),
        )
        yield report(
            rng.choice(["HOT", f"R{rng.randrange(60)}", f"R{rng.randrange(60)}"]),
            rng.choice([0, 1, 1, 2, "002", 3, rng.randrange(9000), 999_999_999]),
            created=rng.choice(
                [
                    time_at(900 * rng.randrange(9)),
                    time_at(86400 * rng.randrange(30)),
                    None,
                ]
            ),
            event=rng.choice(["Booked", "Booked", "Decided", "Decided", "Ended", None]),
            status=rng.choice(["Cleared", "Cleared", "Cleared", "Refused", None]),
            party1=rng.choice(PORTFOLIOS),
            sender=rng.choice(["HOUSE-E", None]),
            message_id=f"M{rng.randrange(90)}",
            uti=rng.choice([..., ..., "REUSED"]),
            prior=rng.choice([None, None, f"R{rng.randrange(70)}"]),
            ticket=rng.choice([None, None, f"K{rng.randrange(20)}"]),
            package=rng.choice([None, None, f"K{rng.randrange(20)}"]),
            deal_date=rng.choice(["2025-03-26", "2025-03-27"]),
            legs=leg_xml,
        )


def _raw_rows(rng):
    documents = [
        *_malformed_documents(),
        *_equivalent_documents(),
        *_edge_case_reports(),
    ]
    documents += [*_boundary_reports(), *_random_reports(rng, 200)]
    edge_case_timestamps = [None, NAN, INFINITY, -INFINITY, -0.5, 0.0]
    edge_case_timestamps += [4102444799.9, 4102444800.0, 1e300, 1.3e9]
    rows = []
    for n, document in enumerate(documents):
        metadata = [
            rng.choice(["trades_stream"] * 9 + ["Trades_Stream"]),
            rng.choice([0, 0, 1, 2]),
            rng.choice([n, n, n // 4, 4090 + n % 12, -n, 2**40 + n]),
            None,
            time_at(
                rng.choice(
                    [900 * (n % 7), 86400 * rng.randrange(30) - 9 * 3600 - n % 2]
                )
            ),
        ]
        if n % 9 == 0:
            metadata[n // 9 % 5] = None
        timestamp = START.timestamp() + rng.choice([0, 60, 61, 60.999, n * 0.123457])
        rows.append(
            (
                tuple(metadata),
                document,
                edge_case_timestamps[n // 5 % 10] if n % 5 == 0 else timestamp,
            )
        )
    rows += rows[::10] + [
        raw_row(7, "<a/>", arrived=time_at(n / 1e6))[1:] for n in (1, 2)
    ]
    row_ids = rng.sample(range(-50, 2**40, 2**40 // 5000), len(rows))
    return [(row_id, *row) for row_id, row in zip(row_ids, rows)]


BAD_JSON = ["", " ", "{", "{} {}", "{},1", "{},1]", "{}]"]
BAD_JSON += ["{'a':1}", '{"a":NaN}', '{"a":01}', '{"a":1,}']
BAD_JSON += [
    '{"a":"\t"}',
    "\ufeff{}",
    "{}\x00",
    "{} // note",
    "[{}]",
    '"{}"',
    "7",
    "null",
]


def _topic_records(rng):
    valid_xml = report("T1", 5)
    values = [None, b"\xff{}", b'{"a":"\xed\xa0\x80"}', b'{"a":"\xc0\xaf"}', b" {}\r\n"]
    values += [text.encode() for text in BAD_JSON]
    values += [
        envelope(payload) for payload in (None, 7, {"a": 1}, ["<a/>"], True, *TEXTS)
    ]
    timestamps = (None, "17", True, [1], 0, -1, 1.3e9, 1735689600, 1e300)
    values += [envelope(valid_xml, timestamp) for timestamp in timestamps]
    values += [
        b'{"trade_msg": "first", "trade_msg": "last", "timestamp": "x", "timestamp": 1e3}',
        b'{"Trade_Msg": "case", "TIMESTAMP": 1, "trace": {"a": 1, "a": 2}, "n": 1, "n": null}',
        b'{"trade\\u005fmsg": "\\/\\ud835\\udcb5", "timestamp": 1744242620.6349621, "whole": 1.0}',
        envelope(
            valid_xml,
            huge=10**30,
            vast=10**40,
            mixed=1,
            rising=1,
            Key="upper",
            key=False,
        ),
        envelope(
            valid_xml,
            mixed="1",
            rising=1.5,
            deep={"é": ["𝒵", None, {}], "a": 1},
            none=None,
        ),
        envelope(
            valid_xml,
            **{"": 1, "a b.c`": "", "row_id": [], "reason": "x", "key_key": 2},
        ),
    ]
    values += map(
        envelope,
        [*_malformed_documents(), *_edge_case_reports(), *_random_reports(rng, 60)],
    )
    values += [envelope(report("NEW", 1, party1=name)) for name in ("FIRST", "SECOND")]
    keys = [None, None, b"", "clé".encode(), b"\xff"]
    records = [
        record(n, value, partition=n % 2, key=keys[n % 5])
        for n, value in enumerate(values)
    ]
    records += [
        record(n, envelope(valid_xml), partition=7)
        for n in (-1, 0, 32767, 32768, 2**45)
    ]
    for topic in ("trades_replay", "Trades_Stream", "heartbeats"):
        records += [record(n, value, topic) for n, value in enumerate(values[20:70])]
    return rng.sample(records, len(records)) + records[::3]


def _stored_messages(rng):
    keys = "clearingBroker1 clearingDCO murex_trade_id party1 party2 tradeSource trade_date usi"
    keys += " agent"
    messages = [
        None,
        "{}",
        *BAD_JSON,
        '{"usi":"x"} tail',
        '{"usi":"a","usi":"b","USI":"c"}',
    ]
    numbers = (7, -1.5, 100.0, -12345678.5, 0.0001, "1.0E9")
    for value in (None, *numbers, True, [1, "é"], {"a": None}, *TEXTS):
        messages.append(json.dumps(dict.fromkeys(keys.split(), value)))
    for _ in range(200):
        message = {key: rng.choice([None, *TEXTS[:10]]) for key in keys.split()}
        message["murex_trade_id"] = rng.choice(["", "1", 1, str(rng.randrange(50))])
        message["trade_date"] = rng.choice(TIMESTAMP_STRINGS)
        messages.append(json.dumps(message, ensure_ascii=rng.random() < 0.5))
    star_graph_messages = [
        {"murex_trade_id": "S", "party1": "HUB", "party2": f"SPOKE{n}"}
        for n in range(9)
    ]
    messages += map(json.dumps, star_graph_messages)
    return list(zip(rng.sample(range(-9, 999), len(messages)), messages))


def _staged_files(rng):
    matching_attrs = (
        'CLEARINGDCO="HOUSE-E" PARTY1="FUND-A" PARTY2="BANK-B" TRADESOURCE="VENUE-D"'
    )
    rows = [
        f'<row MUREX_TRADE_ID="NOTE" USI="U-NOTE" {matching_attrs}/>',
        f'<row MUREX_TRADE_ID="FLAG" USI="U-FLAG" {matching_attrs}><USI/><PARTY1>FUND-A </PARTY1></row>',
        "<row><MUREX_TRADE_ID>007</MUREX_TRADE_ID><USI>a<b>x</b>&amp;c</USI><USI>2nd</USI></row>",
        '<row MUREX_TRADE_ID="007" usi="case"><row MUREX_TRADE_ID="INNER"/></row>',
        '<row MUREX_TRADE_ID=" 007"/><Row MUREX_TRADE_ID="CASE"/><row/><row MUREX_TRADE_ID=""/>',
    ]
    texts = [element("data", "".join(rng.sample(rows, 4))) for _ in range(12)]
    texts += [
        "",
        "<data/>",
        texts[0][:-3],
        element("other", rows[0]),
        "<!DOCTYPE data>" + texts[0],
    ]
    texts += [
        '<?xml version="1.0" encoding="latin-1"?><data xmlns="urn:x"><row USI="é"/></data>'
    ]
    names = ["a.xml", "A.xml", "a.xml"]
    names += ["_hidden", ".dot", "../up", "a b", "é", "", "a\n", "b" * 101]
    names += ["a.xml", "empty", "b" * 100, "c.xml.gz", "c.xml.crc", "7", "d._COPYING_"]
    return [
        (n - 2, name, time_at(n % 3), text)
        for n, (name, text) in enumerate(zip(names, texts))
    ]


def _task_runs(rng):
    runs = [
        (
            run_id,
            rng.choice(["feed", "feed", "Feed", ""]),
            rng.choice(["parse_messages", "refresh_derived"] * 3 + ["Parse_Messages"]),
            time_at(rng.randrange(130) * 60 + rng.choice([0, 0, 0.0005])),
            rng.choice(["SUCCEEDED"] * 4 + ["FAILED", "FAILED", "SKIPPED", "failed"]),
            rng.choice([None, 0, rng.randrange(5000), rng.randrange(5000)]),
            rng.choice([None, -1, 0, 60000, 60001, 86400001, rng.randrange(9000)]),
            rng.choice([None, "", "made-up failure"]),
        )
        for run_id in rng.sample(range(10**6), 500)
    ]
    runs += [
        (-n, "flat", "parse_messages", time_at(n), "SUCCEEDED", n, 50, None)
        for n in range(1, 12)
    ]
    runs += [
        (-n, "idle", "parse_messages", time_at(n), "SUCCEEDED", 3, n, None)
        for n in range(20, 32)
    ]
    return runs + runs[::4]


def _party_directory():
    parents = {
        "FUND-A": "DEEP30",
        "BROKER-C": "UNKNOWN",
        "MIRROR": "MIRROR",
        "TAIL": "LOOP0",
    }
    parents |= {f"DEEP{n}": f"DEEP{n + 1}" for n in range(70)} | {"DEEP70": None}
    parents |= {f"LOOP{n}": f"LOOP{(n + 1) % 21}" for n in range(21)}
    names = {code: code.title() for code in parents if code != "TAIL"}
    return [
        (code, names.get(code), "group", parent) for code, parent in parents.items()
    ]


def edge_case_tables():
    """Return the edge-case rows, keyed by table name."""
    rng = random.Random(7)
    trade_numbers = [None, "", "$1\\0", "12345678", "1234", '"<é>', "42"]
    template_ids = [1, 1, 2, 3, 9, None]
    requests = [
        (n, rng.choice(template_ids), rng.choice(trade_numbers)) for n in range(-5, 60)
    ]
    return {
        "trades_stream": _raw_rows(rng),
        "topic_records": _topic_records(rng),
        "stored_messages": _stored_messages(rng),
        "staged_files": _staged_files(rng),
        "task_runs": _task_runs(rng),
        "send_requests": rng.sample(requests, len(requests)),
        "message_templates": [
            (1, "<a>12345678123456785678</a>"),
            (2, "<none/>"),
            (3, ""),
        ],
        "party_directory": _party_directory(),
        "burst_records": _topic_records(rng),
    }


def write_dataset(folder, tables):
    """Write each table as Parquet. Omitted tables are written empty, except ``schema_files``."""
    tables = {
        "schema_files": [(2, "report.xsd", REPORT_XSD), (1, "report.xsd", "<old")],
        **tables,
    }
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)
