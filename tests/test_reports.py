"""Post reports against the brute-force versions."""

import collections
import datetime as dt

import brute as B
from helpers import expect_keyed, expect_multiset
from postflow.plans import reports as R


def _naive(t):
    return None if t is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_hashtag_counts(spark, tables):
    expect_keyed(R.hashtag_counts(spark, tables), ["tag"], ["n_posts", "n_uses"], B.hashtag_counts(tables))


def test_top_hashtags_daily(spark, tables):
    expect_keyed(R.top_hashtags_daily(spark, tables), ["day", "tag_rank"], ["tag", "n_posts"],
                 B.top_hashtags_daily(tables))


def test_author_post_counts(spark, tables):
    per = collections.defaultdict(list)
    for p in B.posts(tables):
        per[p["user_id"]].append(p)
    exp = {}
    for u, ps in per.items():
        times = [p["post_time"] for p in ps if p["post_time"] is not None]
        tags = {t for p in ps for t in B.lower_tags(p)}
        exp[(u,)] = (len(ps), _naive(min(times)) if times else None, _naive(max(times)) if times else None,
                     len(tags), sum(1 for p in ps if p["retweet_of_id"] is not None))
    expect_keyed(R.author_post_counts(spark, tables), ["user_id"],
                 ["n_posts", "first_post", "last_post", "n_tags", "n_retweets"], exp)


def test_top_authors(spark, tables):
    per = collections.defaultdict(list)
    for p in B.posts(tables):
        per[p["user_id"]].append(p)
    ranked = sorted(per.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:100]
    exp = {(i,): (u, max(ps, key=lambda p: p["id"])["screen_name"], len(ps)) for i, (u, ps) in enumerate(ranked, 1)}
    expect_keyed(R.top_authors(spark, tables), ["author_rank"], ["user_id", "screen_name", "n_posts"], exp)


def test_location_counts(spark, tables):
    expect_keyed(R.location_counts(spark, tables), ["location"], ["n_posts", "n_authors"], B.location_counts(tables))


def test_keyword_share_by_lang(spark, tables):
    c = collections.defaultdict(lambda: [0, 0])
    for p in B.posts(tables):
        c[p["lang"]][0] += 1
        c[p["lang"]][1] += "twitter" in p["text"].lower()
    exp = {(k,): (n, m, m / n) for k, (n, m) in c.items()}
    expect_keyed(R.keyword_share_by_lang(spark, tables), ["lang"], ["n_posts", "n_keyword", "share"], exp)


def test_hourly_volume_by_lang(spark, tables):
    c = collections.Counter((_naive(B.hour(p["post_time"])), p["lang"]) for p in B.posts(tables)
                            if p["post_time"] is not None)
    expect_keyed(R.hourly_volume_by_lang(spark, tables), ["hour", "lang"], ["n_posts"],
                 {k: (v,) for k, v in c.items()})


def test_hashtag_cooccurrence(spark, tables):
    c = collections.Counter()
    for p in B.posts(tables):
        s = sorted(set(B.lower_tags(p)))
        c.update((a, b) for i, a in enumerate(s) for b in s[i + 1:])
    expect_keyed(R.hashtag_cooccurrence(spark, tables), ["tag_a", "tag_b"], ["n_posts"],
                 {k: (v,) for k, v in c.items()})


def test_mention_counts(spark, tables):
    posts_, authors = collections.Counter(), collections.defaultdict(set)
    for p in B.posts(tables):
        for m in set(p["mention_ids"] or []):
            posts_[m] += 1
            authors[m].add(p["user_id"])
    expect_keyed(R.mention_counts(spark, tables), ["mentioned_id"], ["n_posts", "n_authors"],
                 {(k,): (v, len(authors[k])) for k, v in posts_.items()})


def test_retweet_counts(spark, tables):
    per = collections.defaultdict(list)
    for p in B.posts(tables):
        if p["retweet_of_id"] is not None:
            per[p["retweet_of_id"]].append(p)
    exp = {}
    for k, ps in per.items():
        times = [p["post_time"] for p in ps if p["post_time"] is not None]
        exp[(k,)] = (len(ps), len({p["user_id"] for p in ps}), _naive(min(times)) if times else None)
    expect_keyed(R.retweet_counts(spark, tables), ["original_id"], ["n_retweets", "n_retweeters", "first_retweet"],
                 exp)


def test_url_domain_counts(spark, tables):
    import re
    posts_, links = collections.Counter(), collections.Counter()
    for p in B.posts(tables):
        hosts = []
        for u in p["urls"]:
            if "://" not in u:
                continue
            h = re.split(r"[/:?#]", u.split("://", 1)[1], maxsplit=1)[0].lower()
            if h:
                hosts.append(h)
        links.update(hosts)
        posts_.update(set(hosts))
    expect_keyed(R.url_domain_counts(spark, tables), ["host"], ["n_posts", "n_links"],
                 {(k,): (posts_[k], v) for k, v in links.items()})


def test_term_frequency(spark, tables):
    per = collections.defaultdict(collections.Counter)
    for p in B.posts(tables):
        if p["lang"] is not None:
            per[p["lang"]].update(B.words(p["text"]))
    exp = {}
    for lang, c in per.items():
        for i, (w, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20], 1):
            exp[(lang, i)] = (w, n)
    expect_keyed(R.term_frequency(spark, tables), ["lang", "word_rank"], ["word", "n_posts"], exp)


def test_author_location_mode(spark, tables):
    per = collections.defaultdict(collections.Counter)
    users = set()
    for p in B.posts(tables):
        users.add(p["user_id"])
        loc = B.normalize_location(p["location"])
        if loc is not None:
            per[p["user_id"]][loc] += 1
    exp = {}
    for u in users:
        c = per.get(u)
        if not c:
            exp[(u,)] = (None, 0)
        else:
            exp[(u,)] = (sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0][0], len(c))
    expect_keyed(R.author_location_mode(spark, tables), ["user_id"], ["location", "n_locations"], exp)


def test_new_hashtags_daily(spark, tables):
    first = {}
    for p in B.posts(tables):
        if p["post_time"] is None:
            continue
        for t in set(B.lower_tags(p)):
            k = (p["post_time"], p["id"])
            if t not in first or k < first[t]:
                first[t] = k
    exp = {(t,): (k[0].date(), _naive(k[0]), k[1]) for t, k in first.items()}
    expect_keyed(R.new_hashtags_daily(spark, tables), ["tag"], ["first_day", "first_time", "first_post_id"], exp)


def test_hashtag_trend_spikes(spark, tables):
    ps = [p for p in B.posts(tables) if p["post_time"] is not None]
    first = min(B.hour(p["post_time"]) for p in ps)
    c = collections.Counter()
    for p in ps:
        for t in set(B.lower_tags(p)):
            c[(t, B.hour(p["post_time"]))] += 1
    exp = {}
    for (t, h), n in c.items():
        if h - dt.timedelta(hours=24) < first:
            continue
        base = sum(c.get((t, h - dt.timedelta(hours=i)), 0) for i in range(1, 25)) / 24
        if n >= 10 and n >= 3 * base:
            exp[(t, _naive(h))] = (n, base)
    expect_keyed(R.hashtag_trend_spikes(spark, tables), ["tag", "hour"], ["n", "baseline"], exp)


def test_author_sessions(spark, tables):
    ev = collections.defaultdict(list)
    for p in B.posts(tables):
        if p["post_time"] is not None:
            ev[p["user_id"]].append(_naive(p["post_time"]))
    exp = B.sessions(ev)
    expect_keyed(R.author_sessions(spark, tables), ["user_id", "session_start"], ["session_end", "n_posts"], exp)


def test_reply_counts(spark, tables):
    ps = B.posts(tables)
    ids = {p["id"] for p in ps}
    per = collections.defaultdict(list)
    for p in ps:
        if p["reply_to_id"] is not None:
            per[p["reply_to_id"]].append(p["user_id"])
    exp = {(k,): (len(v), len(set(v)), k in ids) for k, v in per.items()}
    expect_keyed(R.reply_counts(spark, tables), ["post_id"], ["n_replies", "n_repliers", "in_feed"], exp)


def _rule_matches(tables):
    rules = B.rules(tables)
    out = []
    for p in B.posts(tables):
        for r in rules:
            if B.rule_match(r, p["text"], p["joined"], p["lang"]):
                out.append((p, r[0]))
    return out


def test_rule_matches(spark, tables):
    expect_multiset(R.rule_matches(spark, tables), [(p["id"], r) for p, r in _rule_matches(tables)])


def test_rule_match_daily_counts(spark, tables):
    c = collections.defaultdict(list)
    for p, r in _rule_matches(tables):
        if p["post_time"] is not None:
            c[(r, p["post_time"].date())].append(p["user_id"])
    expect_keyed(R.rule_match_daily_counts(spark, tables), ["rule_id", "day"], ["n_posts", "n_authors"],
                 {k: (len(v), len(set(v))) for k, v in c.items()})


def test_source_app_counts(spark, tables):
    per = collections.defaultdict(list)
    for p in B.posts(tables):
        src = B.as_text(p["obj"].get("source"))
        per[_app(src)].append(p["user_id"])
    expect_keyed(R.source_app_counts(spark, tables), ["app"], ["n_posts", "n_authors"],
                 {(k,): (len(v), len(set(v))) for k, v in per.items()})


def _app(src):
    import re
    if src is None:
        return None
    m = re.search(r"<a[^>]*>(.*?)</a>", src)
    return m.group(1) if m and m.group(1) != "" else src.strip(" ")


def test_author_hourly_profile(spark, tables):
    c = collections.Counter((p["user_id"], p["post_time"].hour) for p in B.posts(tables) if p["post_time"] is not None)
    expect_keyed(R.author_hourly_profile(spark, tables), ["user_id", "hour_of_day"], ["n_posts"],
                 {k: (v,) for k, v in c.items()})
