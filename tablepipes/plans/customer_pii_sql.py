"""Reference SQL (DuckDB dialect) for the customer personal-data jobs."""

_COLUMNS = ["id", "first_name", "last_name", "email", "gender", "ip_address", "phone_number", "date_of_birth",
            "SSN", "Address", "City", "State", "Postal_Code", "Country", "Account_Balance", "loyalty_points",
            "signup_date", "notes_extra"]
_NUMBERS = {"id", "Account_Balance", "loyalty_points"}
_MASKED = {"first_name", "last_name", "ip_address", "phone_number", "email", "date_of_birth", "SSN",
           "Address", "City", "Postal_Code", "notes_extra"}

LOAD_CUSTOMER_RECORDS = "SELECT " + ", ".join(_COLUMNS) + " FROM customer_pii"

MASK_CUSTOMER_PII = "SELECT " + ", ".join(
    f"regexp_replace({c}, '[^\\n]', '*', 'g') AS {c}" if c in _MASKED else c for c in _COLUMNS
) + " FROM customer_pii"

CUSTOMER_PII_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    + ("0" if c in _NUMBERS else f"count(*) FILTER (WHERE regexp_full_match({c}, '[ \\t\\r\\n]*'))")
    + f" AS blank_count, max(length(CAST({c} AS VARCHAR))) AS max_length FROM customer_pii"
    for c in _COLUMNS)

_TIDY = {c: c if c in _NUMBERS else f"nullif(trim(replace(replace({c}, '\r\n', '\n'), '\r', '\n'), ' \t\n'), '')"
         for c in _COLUMNS}
_TIDY["date_of_birth"] = (f"CASE WHEN regexp_full_match({_TIDY['date_of_birth']}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
                          f"THEN CAST(try_strptime({_TIDY['date_of_birth']}, '%m/%d/%Y') AS DATE) END")
_TIDY["signup_date"] = (f"CASE WHEN regexp_full_match({_TIDY['signup_date']}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                        f"THEN TRY_CAST({_TIDY['signup_date']} AS DATE) END")

CLEAN_CUSTOMER_RECORDS = "SELECT DISTINCT " + ", ".join(f"{sql} AS {c}" for c, sql in _TIDY.items()) + " FROM customer_pii"
