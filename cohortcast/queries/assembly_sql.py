"""DuckDB reference SQL for the feature assembly queries."""

_JOB_CODES = "job_dep eco_sect employee_count employer_type job_category type_of_contract work_condition".split()

ALL_PERSONS = """
SELECT 'learn' AS cohort, * FROM learn_persons
UNION ALL BY NAME
SELECT 'scoring' AS cohort, * FROM scoring_persons
"""

CLUB_COUNTS = """
SELECT primary_key, count(club) AS n_sport_clubs
FROM sport_memberships WHERE primary_key IS NOT NULL GROUP BY primary_key
"""

FLAT_GEOGRAPHY = """
SELECT a.*, p.community_size, substr(a.insee_code, 1, 2) AS dep_from_code, d.dep_name, d.reg, d.reg_name
FROM city_adm a
LEFT JOIN city_pop p ON p.insee_code = a.insee_code
LEFT JOIN departments d ON d.dep = substr(a.insee_code, 1, 2)
"""

PERSON_GEOGRAPHY = f"""
SELECT p.cohort, p.primary_key, p.insee_code, g.dep, g.reg, g.city_type, g.community_size
FROM ({ALL_PERSONS}) p LEFT JOIN ({FLAT_GEOGRAPHY}) g ON g.insee_code = p.insee_code
"""

JOB_GROUPS = """
SELECT job_kind, primary_key, job_desc, n2 AS job_desc_n2
FROM (
    SELECT 'current' AS job_kind, primary_key, job_desc FROM current_jobs
    UNION ALL
    SELECT 'retired', primary_key, job_desc FROM retired_jobs
) LEFT JOIN job_desc_map ON n3 = job_desc
"""

CURRENT_AND_RETIRED_JOBS = f"""
SELECT p.primary_key,
    c.job_dep, c.job_desc, {", ".join(f"c.{name}" for name in _JOB_CODES[1:])},
    if(isnan(c.working_hours), NULL, c.working_hours) AS working_hours,
    if(isnan(c.remuneration), NULL, c.remuneration) AS remuneration,
    r.job_dep AS job_dep_retired, r.job_desc AS job_desc_retired,
    {", ".join(f"r.{name} AS {name}_retired" for name in _JOB_CODES[1:])},
    if(isnan(r.working_hours), NULL, r.working_hours) AS working_hours_retired, r.last_dep
FROM learn_persons p
LEFT JOIN current_jobs c ON c.primary_key = p.primary_key
LEFT JOIN retired_jobs r ON r.primary_key = p.primary_key
"""

COHORT_FEATURES = f"""
SELECT p.cohort, p.primary_key, p.target,
    p.age_2020, p.sex, p.family_type, p.occupation_42, p.qualification, p.activity_type, p.is_student,
    e.emp_type,
    {", ".join(f"c.{name}" for name in _JOB_CODES)},
    if(isnan(c.working_hours), NULL, c.working_hours) AS working_hours,
    if(isnan(c.remuneration), NULL, c.remuneration) AS remuneration,
    f.retirement_age, f.former_occupation_42, f.former_emp_type,
    {", ".join(f"r.{name} AS {name}_retired" for name in _JOB_CODES)},
    if(isnan(r.working_hours), NULL, r.working_hours) AS working_hours_retired, r.last_dep,
    if(isnan(n.retirement_pay), NULL, n.retirement_pay) AS retirement_pay,
    coalesce(s.n_sport_clubs, 0) AS n_sport_clubs,
    g.dep, g.reg, g.city_type, g.community_size,
    cm.n2 AS job_desc_n2, rm.n2 AS job_desc_n2_retired,
    (e.emp_type IS NOT NULL)::INT AS has_job,
    (c.eco_sect IS NOT NULL)::INT AS has_employee_job,
    (f.retirement_age IS NOT NULL)::INT AS is_retired,
    (r.eco_sect IS NOT NULL)::INT AS has_retired_employee_job,
    (if(isnan(n.retirement_pay), NULL, n.retirement_pay) IS NOT NULL)::INT AS has_pension,
    (s.primary_key IS NOT NULL)::INT AS has_sport_membership
FROM ({ALL_PERSONS}) p
LEFT JOIN emp_types e ON e.primary_key = p.primary_key
LEFT JOIN current_jobs c ON c.primary_key = p.primary_key
LEFT JOIN retired_former f ON f.primary_key = p.primary_key
LEFT JOIN retired_jobs r ON r.primary_key = p.primary_key
LEFT JOIN retired_pensions n ON n.primary_key = p.primary_key
LEFT JOIN ({CLUB_COUNTS}) s ON s.primary_key = p.primary_key
LEFT JOIN ({FLAT_GEOGRAPHY}) g ON g.insee_code = p.insee_code
LEFT JOIN job_desc_map cm ON cm.n3 = c.job_desc
LEFT JOIN job_desc_map rm ON rm.n3 = r.job_desc
"""

LABELED_FEATURES = (
    f"SELECT * EXCLUDE (cohort) FROM ({COHORT_FEATURES}) WHERE cohort = 'learn'"
)

SCORING_FEATURES = f"SELECT * EXCLUDE (cohort, target) FROM ({COHORT_FEATURES}) WHERE cohort = 'scoring'"

PRESENCE_FLAGS = f"""
SELECT cohort, primary_key, has_job, has_employee_job, is_retired, has_retired_employee_job, has_pension,
    has_sport_membership, n_sport_clubs
FROM ({COHORT_FEATURES})
"""

_PLAIN_JOB_VALUES = [name for name in _JOB_CODES if name != "type_of_contract"]
_PLAIN_JOB_VALUES += ["working_hours", "remuneration", "job_desc_n2"]

RECONCILED_FEATURES = f"""
SELECT * EXCLUDE (idle, discarded) REPLACE (
    if(idle, NULL, f.emp_type) AS emp_type,
    if(idle, 0, has_job) AS has_job,
    if(discarded, 0, has_employee_job) AS has_employee_job,
    CASE WHEN discarded OR type_of_contract IS NULL THEN NULL
        WHEN f.emp_type = 'sal_perm' THEN 'PERM'
        WHEN starts_with(f.emp_type, 'sal_') THEN nullif(type_of_contract, 'PERM')
        ELSE type_of_contract END AS type_of_contract,
    {", ".join(f"if(discarded, NULL, {name}) AS {name}" for name in _PLAIN_JOB_VALUES)}
)
FROM (
    SELECT *, activity_type <> 'act.work' AS idle, idle OR starts_with(emp_type, 'self_') AS discarded
    FROM ({LABELED_FEATURES})
) f
"""
