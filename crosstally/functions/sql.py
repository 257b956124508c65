"""DuckDB expression text shared by the SQL kept beside each query.

These mirror the Spark expressions in ``crosstally.functions.expressions``
so each query's SQL can state what the query returns over the raw tables.
"""

# Host of crm.url, as ``expressions.url_host``.
HOST = (r"nullif(regexp_extract(regexp_replace(url, '^\s+|\s+$', '', 'g'), "
        r"'^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)', 1), '')")

# The paid CRM set of the reconciliation, as a subquery with a hostname column.
PAID_CRM = ("(SELECT * FROM (SELECT *, " + HOST + " AS hostname FROM crm WHERE utm_source = 'adwords') "
            "WHERE hostname IS NOT NULL)")

# All CRM rows with a hostname column.
HOSTED_CRM = "(SELECT *, " + HOST + " AS hostname FROM crm)"



def report_date(col: str = "date") -> str:
    """Report date text in either stored format, as ``expressions.report_date``."""
    return (f"coalesce(CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') THEN try_strptime({col}, '%Y%m%d') END, "
            f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d') END)::DATE")


REPORT_DATE = report_date()

# Digit-only event count as BIGINT, NULL otherwise.
DIGITS = "CASE WHEN regexp_full_match(totalEvents, '[0-9]+') THEN TRY_CAST(totalEvents AS BIGINT) END"

# The day after the last CRM date: the default run date.
AS_OF = "(SELECT max(date) + 1 FROM crm)"
