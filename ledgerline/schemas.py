"""Declared schemas of the input tables, as DDL strings.

Reading applies them with casts, so a source whose physical types differ slightly
(for example money stored as double in an export) still yields the declared types.
"""

SHOPPERS = (
    "id_client bigint, total_amount float, gender string, age int, count_city int, "
    "response_communication int, communication_3month int, tenure int"
)
RECEIPT_LINES = (
    "date_new date, id_check bigint, id_client bigint, count_products decimal(18,3), "
    "sum_payment decimal(18,2)"
)
VACANCY_PAGES = "fetch_id bigint, fetched_at timestamp_ntz, keyword_pos int, page int, body string"
VACANCY_HISTORY = (
    "id string, title string, city string, company string, salary_from decimal(18,2), "
    "salary_to decimal(18,2), currency string, experience string, published_at string, "
    "url string, status string, requirement string"
)
SKILL_ALIASES = "skill string, alias string"
STAFF = (
    "emp_id bigint, age int, monthly_income decimal(18,2), years_at_company int, "
    "termination_date date, job_role string, education string, satisfaction int, "
    "gender string, hire_date date"
)
DEALS = (
    "deal_id bigint, sale_date date, manager_id bigint, partner_id bigint, "
    "location_id int, amount decimal(18,2)"
)
SALES_PLANS = "manager_id bigint, plan_month date, plan_amount decimal(18,2)"
PARTNERS = "partner_id bigint, name string, business_line string"
LOCATIONS = "location_id int, city string, region string"
CHAT_EVENTS = "chat_id bigint, seq bigint, kind string, text string, sent_at timestamp_ntz"
CHAT_RESPONSES = "chat_id bigint, seq bigint, body string, error string"

TABLES = {
    "shoppers": SHOPPERS,
    "receipt_lines": RECEIPT_LINES,
    "vacancy_pages": VACANCY_PAGES,
    "vacancy_history": VACANCY_HISTORY,
    "skill_aliases": SKILL_ALIASES,
    "staff": STAFF,
    "deals": DEALS,
    "sales_plans": SALES_PLANS,
    "partners": PARTNERS,
    "locations": LOCATIONS,
    "chat_events": CHAT_EVENTS,
    "chat_responses": CHAT_RESPONSES,
}

# Vacancy history columns in export order, with the Russian CSV headers of the saved list.
HISTORY_CSV_HEADERS = [
    ("id", "ID"),
    ("title", "Название"),
    ("city", "Город"),
    ("company", "Компания"),
    ("salary_from", "Зарплата От"),
    ("salary_to", "Зарплата До"),
    ("currency", "Валюта"),
    ("experience", "Опыт"),
    ("published_at", "Дата"),
    ("url", "Ссылка"),
    ("status", "Статус"),
    ("requirement", "Требования"),
]
