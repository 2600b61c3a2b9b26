"""Reference SQL of the jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside this module computes, over the input tables registered
as views under their table names, the same rows as the job of that name. The files
are written for DuckDB and serve as an independent statement of each job's result in
the comparison tests. Those that start with the line ``-- over donor_chain`` read the
steps in ``shared/donor_chain.sql``, from name rules to segments, by their names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
OVER_CHAIN = "-- over donor_chain\n"

# Jobs that read one step of another job's result: (job whose SQL is the base, SQL over
# that result registered as ``base``).
DERIVED_SQL = {
    "initial_segment": (
        "donor_segmentation_rfm",
        "select family_name, is_recurring, is_monthly, case when not is_recurring then 'one_time' "
        "when not is_monthly then 'rec_not_monthly' end as initial_segment from base",
    ),
    "r_score": (
        "donor_segmentation_rfm",
        "select family_name, recency, median_recent_interval, r_score from base where is_monthly",
    ),
    "fm_scores": (
        "donor_segmentation_rfm",
        "select family_name, frequency, monetary, f_score, m_score from base where is_monthly",
    ),
    "rfm_scores": ("donor_segmentation_rfm", "select family_name, r_score, f_score, m_score, rfm_score from base"),
    "donor_segments": ("donor_segmentation_rfm", "select family_name, rfm_score, segment from base"),
    "pruned_donors": ("fill_location", "select family_name, city, state, country from base"),
    "segment_profile_by_state": (
        "donor_segmentation_rfm",
        "select state, segment, count(*) as donors, sum(monetary) as total_giving, "
        "median(med_amount) as median_median_gift from base group by state, segment",
    ),
    "dedup_canonical": (
        "propagate_email_names_donors",
        "select donor_type, family_name, email, address_line_1, address_line_2, city, state, postal_code, country "
        "from (select *, row_number() over (partition by family_name order by email asc nulls last, "
        "address_line_1 asc nulls last, city asc nulls last, state asc nulls last, postal_code asc nulls last, "
        "donor_type asc nulls last, address_line_2 asc nulls last, country asc nulls last) as rn from base) "
        "where rn = 1",
    ),
}


def reference_sql(name: str) -> str:
    return all_reference_sql()[name]


def _derived(base_sql: str, step_sql: str) -> str:
    return f"with base as (\n{base_sql.strip().rstrip(';')}\n)\n{step_sql}"


def all_reference_sql() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    chain = (SQL_DIR / "shared" / "donor_chain.sql").read_text()
    out = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    for name, sql in out.items():
        if sql.startswith(OVER_CHAIN):
            out[name] = f"with {chain}\nselect * from (\n{sql.removeprefix(OVER_CHAIN).strip().rstrip(';')}\n)"
    for name, (base, step) in DERIVED_SQL.items():
        if base in out:
            out[name] = _derived(out[base], step)
    return out
