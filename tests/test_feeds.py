"""Feed parsing: RSS, Atom, lenient entities, broken payloads and search feeds."""

from holdwise.operators import feeds

# Made-up feed documents for the tests.
RSS = ("<?xml version='1.0'?><rss><channel><title> Kabar </title>"
       "<item><title> One </title><link> https://a/1 </link><description><![CDATA[<p>x & y</p>]]></description>"
       "<pubDate>Wed, 03 Jan 2024 08:00:00 +0700</pubDate></item>"
       "<item><summary>S &amp; P&nbsp;Q</summary><updated>2024-01-01T00:00:00Z</updated></item>"
       "</channel></rss>")
ATOM = ("<feed xmlns='http://www.w3.org/2005/Atom'><entry><title>A</title><link href='https://b/1'/>"
        "<link href='https://b/2'/><published>2024-01-02T00:00:00Z</published></entry></feed>")


def test_rss_items_in_order():
    ok, items = feeds.parse_feed(RSS, "https://feed")
    assert ok
    assert items[0] == ("One", "https://a/1", "<p>x & y</p>", "Wed, 03 Jan 2024 08:00:00 +0700", "Kabar")
    assert items[1] == ("", "", "S & P Q", "2024-01-01T00:00:00Z", "Kabar")


def test_atom_link_is_first_href_and_source_falls_back_to_url():
    ok, items = feeds.parse_feed(ATOM, "https://feed")
    assert ok and items == [("A", "https://b/1", "", "2024-01-02T00:00:00Z", "https://feed")]


def test_stray_ampersand_is_read_leniently():
    ok, items = feeds.parse_feed("<rss><channel><item><title>A & B</title></item></channel></rss>", "u")
    assert ok and items[0][0] == "A & B"


def test_broken_and_missing_payloads_are_rejected():
    assert feeds.parse_feed("<rss><channel><item><title>A</title>", "u") == (False, [])
    assert feeds.parse_feed(None, "u") == (False, [])
    assert feeds.parse_feed("<rss><channel></channel></rss>", "u") == (True, [])


def test_search_feed_keeps_fields_as_sent_and_limits():
    doc = "<rss><channel>" + "".join(f"<item><title> T{i} </title></item>" for i in range(15)) + "</channel></rss>"
    ok, items = feeds.parse_search_feed(doc, 10)
    assert ok and len(items) == 10 and items[0] == (" T0 ", "", "")


def test_parse_feed_payloads_job(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 5, 1, 2, 3)
    df = spark.createDataFrame([(1, "https://feed", t, RSS), (2, "https://feed", t, "<rss>"), (3, "https://feed", t, None)],
                               "payload_id bigint, feed_url string, fetched_at timestamp, xml string")
    parsed = feeds.parse_feed_payloads(df).collect()
    assert sorted((r["payload_id"], r["kind"]) for r in parsed) == [(1, "item"), (1, "item"), (2, "rejected"),
                                                                     (3, "rejected")]
    assert {r["fetched_at"] for r in parsed} == {t}


def test_fields_of_other_namespaces_are_no_plain_fields():
    item = ("<item><media:title>M</media:title><atom:link href='x'/><itunes:summary>I</itunes:summary>"
            "<title>T</title><link>https://a/1</link><description>D</description></item>")
    xml = ("<rss xmlns:media='m' xmlns:atom='http://www.w3.org/2005/Atom' xmlns:itunes='i'><channel><title>F</title>"
           f"{item}</channel></rss>")
    assert feeds.parse_feed(xml, None) == (True, [("T", "https://a/1", "D", "", "F")])


def test_rejected_payloads_keep_their_columns_and_give_a_reason(spark):
    texts = [RSS, ATOM, "<rss/>", None, "", "<rss><item>", "<a>&copy;</a>", "<a>x & y&nbsp;</a>"]
    rows = [("polls", k, "https://feed", None, xml) for k, xml in enumerate(texts)]
    payloads = spark.createDataFrame(rows, "origin string, payload_id long, feed_url string, fetched_at timestamp, xml string")
    out = feeds.rejected_payloads(payloads).collect()
    assert sorted(r["payload_id"] for r in out) == [3, 4, 5, 6]
    assert all(r["reason"] and r["origin"] == "polls" and r["fetched_at"] is None for r in out)


def test_search_feeds_are_read_leniently_up_to_a_fault():
    item = "<item><title>A&nbsp;&amp; B & C &copy; &foo; &#x41;<![CDATA[&nbsp;]]></title></item>"
    wanted = ("A & B & C © &foo; A&nbsp;", "", "")
    whole = f"<rss><channel>{item}{item}</channel></rss>"
    assert feeds.parse_search_feed(whole, 10) == (True, [wanted, wanted])
    for cut in (f"<rss><channel>{item}<item><title>B</title>", f"<rss>{item}</rss></rss>", f"<rss>{item}</wrong>{item}", f"<rss>{item}<x:y/>{item}"):
        assert feeds.parse_search_feed(cut, 10) == (False, [wanted])
        assert feeds.parse_search_feed(cut, 10, lenient=False) == (False, [])
    assert feeds.parse_search_feed("", 10)[1] == feeds.parse_search_feed(None, 10)[1] == []
