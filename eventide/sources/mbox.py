"""Mailbox archives to mail records, with native string and array expressions.

Each archive piece holds whole mails. A mail starts at a line beginning with
the envelope marker (``From dev-return`` by default) and runs to the next
one. Its headers end at the first blank line, which starts the body. Body
lines ending in ``=`` are soft breaks: the ``=`` and the newline go. Header
names match in any case and the last occurrence wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separators of the delimited mail record format: between fields, after each record.
FIELD_SEP = "#|#"
RECORD_SEP = "##//##"
MAIL_COLUMNS = ["message_id", "ts", "sender", "subject", "body", "reply_to"]


def split_mails(archive: DataFrame, prefix: str = "From dev-return") -> DataFrame:
    """One row per mail text, its last newline included: pieces are cut before every line that starts with ``prefix``."""
    pieces = F.split(F.col("content"), "(?<=\n)(?=" + _regex_quote(prefix) + ")", -1)
    mails = archive.select("archive", "chunk", F.posexplode(pieces).alias("pos", "mail"))
    return mails.filter(F.col("mail").startswith(prefix))


def _regex_quote(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c not in " -_" else c for c in text)


def _header(lines: Column, name: str) -> Column:
    """Rest of the last header line starting with ``name`` (any case), or null."""
    size = len(name)
    values = F.transform(
        lines, lambda l: F.when(F.lower(F.substring(l, 1, size)) == name, F.substring(l, size + 1, 1 << 30))
    )
    found = F.filter(values, lambda v: v.isNotNull())
    return F.when(F.size(found) > 0, F.element_at(found, -1))


def parse_mails(mails: DataFrame) -> DataFrame:
    """Extract the six record fields of each mail; fields are null where the mail lacks them."""
    text = F.col("mail")
    # The last newline ends the last line, and empty lines before the next mail belong to neither.
    text = F.rtrim(text, F.lit("\n"))
    lines = F.split(text, "\n", -1)
    blank_at = F.array_position(F.transform(lines, lambda l: l.rlike("^[\\x00-\\x20]*$")), True)
    head = F.when(blank_at > 0, F.slice(lines, 1, blank_at - 1)).otherwise(lines)
    body_lines = F.when(blank_at > 0, F.slice(lines, blank_at, F.size(lines) - blank_at + 1))
    body = F.array_join(
        F.transform(
            body_lines,
            lambda l: F.when(l.endswith("="), F.substring(l, F.lit(1), F.length(l) - 1)).otherwise(
                F.concat(l, F.lit("\n"))
            ),
        ),
        "",
    )
    envelope = F.element_at(lines, 1)
    stamp = F.regexp_replace(F.substring(envelope, -24, 24), " +", " ")
    no_weekday = F.regexp_replace(stamp, "^[A-Za-z]+ ", "")
    ts = F.try_to_timestamp(no_weekday, F.lit("MMM d HH:mm:ss yyyy"))
    return mails.select(
        _header(head, "message-id: ").alias("message_id"),
        F.date_format(ts, "yyyy-MM-dd-HH:mm:ss").alias("ts"),
        _header(head, "from: ").alias("sender"),
        _header(head, "subject: ").alias("subject"),
        F.when(body.rlike("[^\\x00-\\x20]"), body).alias("body"),
        F.coalesce(_header(head, "in-reply-to: "), F.lit("null")).alias("reply_to"),
    )


def complete_mails(parsed: DataFrame) -> DataFrame:
    """Mails with every required field and no field holding a record separator."""
    ok = F.lit(True)
    for c in MAIL_COLUMNS:
        ok = ok & F.col(c).isNotNull() & ~F.col(c).contains(FIELD_SEP) & ~F.col(c).contains(RECORD_SEP)
    return parsed.filter(ok)


def mails_from_archive(archive: DataFrame, prefix: str = "From dev-return") -> DataFrame:
    """Complete mail records extracted from archive pieces; repeated mails stay repeated."""
    return complete_mails(parse_mails(split_mails(archive, prefix)))
