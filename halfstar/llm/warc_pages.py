"""Archive web pages as WARC records, deduplicating identical payloads."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.sql import aliased_exprs
from halfstar.llm.batches import to_utf8_bytes
from halfstar.llm.bloom import apply_bloom_filter
from halfstar.llm.rows import lookup_mark, with_row_keys
from halfstar.llm.warc_source import read_warc, write_warc
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialise, scratch_scope

PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"


def _base32(sha1: str) -> str:
    """Build a SQL expression that converts a hex SHA-1 digest to base32 in 40-bit chunks."""
    chunks = ", ".join(
        f"lpad(conv(substr({sha1}, {pos}, 10), 16, 32), 8, '0')"
        for pos in range(1, 41, 10)
    )
    return f"translate(concat({chunks}), '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"


def _record_id(page_col: str) -> str:
    """Build a SQL expression for a name-based UUID, so a revisit can derive the ID of its response record."""
    digest = f"md5(concat(to_json({page_col}), content))"
    return f"regexp_replace({digest}, '^(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})$', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def _find_revisits(rows: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each revisit's `key`, with the page it refers to as `mark`. Only digests and URLs are shuffled."""
    eligible = rows.filter(F.length("payload") >= min_revisit_bytes)
    digests = materialise(
        eligible.selectExpr("key", "page", "unhex(left(content, 40)) AS content"),
        "digests",
    )
    duplicate_hashes = (
        digests.groupBy(F.xxhash64("content").alias("hash")).count().filter("count > 1")
    )
    candidates = materialise(
        apply_bloom_filter(
            digests, "content", materialise(duplicate_hashes, "repeated-hashes")
        ),
        "copies",
    )
    originals = materialise(
        candidates.groupBy("content").agg(*aliased_exprs(mark="max(page)")),
        "shared-payloads",
    )
    return (
        lookup(candidates, originals, "content", "inner")
        .filter("NOT mark <=> page")
        .select("key", "mark")
    )


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 0, captured_at: datetime | None = None
) -> DataFrame:
    """Build the WARC records for `write_pages`. Scans the pages twice and never shuffles their payloads."""
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("'%Y-%m-%dT%H:%M:%SZ'")
    )
    page = F.expr(
        f"struct(bigint(doc_id) AS id, coalesce(string(row.url), '{NO_URL}') AS url) AS page"
    )
    keyed_pages = with_row_keys(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    rows = keyed_pages.select(
        "key", page, to_utf8_bytes("text").alias("payload")
    ).withColumn("content", F.sha2("payload", 256))
    with_original = rows.withColumn(
        "original", lookup_mark(_find_revisits(rows, min_revisit_bytes))
    )
    revisit_fields = (
        f"map('WARC-Profile', '{REVISIT_PROFILE}', 'WARC-Refers-To-Target-URI', original.url, "
        f"'WARC-Refers-To-Date', {date})"
    )
    fields = aliased_exprs(
        record_type="IF(is_revisit, 'revisit', 'response')",
        record_id=_record_id("page"),
        date=date,
        target_uri="page.url",
        payload_digest=f"'sha1:' || {_base32('sha1')}",
        refers_to=f"IF(is_revisit, {_record_id('original')}, NULL)",
        content_type="'application/http; msgtype=response'",
        headers=f"map_concat(map('{PAGE_ID_FIELD}', string(page.id)), IF(is_revisit, {revisit_fields}, map()))",
        http_headers=r"'HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ' "
        "|| length(payload)",
        payload="IF(is_revisit, NULL, payload)",
    )
    return with_original.selectExpr(
        "*", "sha1(payload) AS sha1", "original IS NOT NULL AS is_revisit"
    ).select(*fields)


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row, with the UTF-8 encoded HTML as its payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    (ID, URL) becomes a response record, and the others become revisit records that refer to it and have
    no payload. Null HTML is written as empty, a null URL as `about:blank`, and null IDs sort lowest.
    Duplicate rows produce duplicate records. Pages are never truncated, extra columns are ignored, and
    empty input produces an empty directory. Input not read directly from Parquet is materialised first.
    """
    with scratch_scope():
        write_warc(build_page_records(pages, min_revisit_bytes, captured_at), path)


def page_inventory(spark: SparkSession, path: str) -> DataFrame:
    """List archived pages with `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`.

    Size and digest (base32 SHA-1) are computed from the stored payload. A revisit uses the payload of
    the response it refers to, and `refers_to` is that response's page ID. All three are null for a
    revisit whose response isn't in the directory. Only response payloads are decompressed.
    """
    page_exprs = (
        f"try_cast(headers['{PAGE_ID_FIELD.lower()}'] AS BIGINT) AS page_id",
        "target_uri AS url",
        "record_type",
    )
    responses = read_warc(spark, path, "record_type = 'response'")
    response_exprs = (
        "unhex(md5(record_id)) AS record",
        "bigint(length(payload)) AS size",
        "unhex(sha1(payload)) AS sha1",
    )
    responses = materialise(
        responses.selectExpr(*page_exprs, *response_exprs), "responses"
    )
    revisits = read_warc(spark, path, "record_type = 'revisit'", payloads=False)
    revisits = materialise(
        revisits.selectExpr(*page_exprs, "unhex(md5(refers_to)) AS record"), "revisits"
    )
    originals = apply_bloom_filter(
        responses, "record", revisits.select(F.xxhash64("record").alias("hash"))
    )
    originals = originals.groupBy("record").agg(
        *aliased_exprs(of="max(struct(page_id AS refers_to, size, sha1))")
    )
    resolved = lookup(revisits, originals.select("record", "of.*"), "record")
    digest = f"{_base32('hex(sha1)')} AS payload_digest"
    records = responses.unionByName(resolved, allowMissingColumns=True)
    return records.selectExpr(
        "page_id", "size AS payload_bytes", digest, "record_type", "refers_to", "url"
    )
