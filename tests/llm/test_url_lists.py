"""Block lists against judging every fetch by every entry."""

import datetime as dt
import random

from fleetspark.llm.url_lists import judge_captures


def test_each_fetch_is_judged_by_the_lists_of_its_time(spark):
    rng = random.Random(7)
    hosts = ["a.org", "b.a.org", "c.net", "org"]  # invented hosts
    day = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(120))
    moments = {(rng.choice(hosts), rng.choice("xy"), day()): rng.random() < 0.5 for _ in range(60)}
    entries = [(*key, listed) for key, listed in moments.items()]
    pages = [(i, f"http://{rng.choice(hosts)}/p") for i in range(8)] + [(None, "http://c.net/")]
    captures = [(*page, day()) for page in pages for _ in range(6)] + [(1, "http://c.net/", None)]

    def verdict(url, at):
        host, found = url.split("/")[2], set()
        for domain, category in {key[:2] for key in moments}:
            past = [(when, listed) for (d, c, when), listed in moments.items() if (d, c) == (domain, category) and at and when <= at]
            if past and max(past)[1] and (host == domain or host.endswith("." + domain)):
                found.add(category)
        return sorted(found)

    got = judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp_ntz"),
                         spark.createDataFrame(entries, "domain string, category string, dated timestamp_ntz, listed boolean"))
    key = lambda row: (row[0] or -1, str(row[1]), row[2:])
    expected = [(page, at, bool(verdict(url, at)), verdict(url, at)) for page, url, at in captures]
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected, key=key)
    assert any(e[2] for e in expected) and not all(e[2] for e in expected)
