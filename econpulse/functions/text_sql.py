"""DuckDB SQL equivalents of the text functions, for the reference queries in report tests."""

_WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_DATE_PATTERN = (
    r"\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}|\d\d?\.\d\d?\.\d{4}|\d{4}-\d\d-\d\d"
)
_TIME_PATTERN = r" (\d|[01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?"


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def title_key(title: str) -> str:
    collapsed = (
        f"regexp_replace(coalesce({title}, ''), '[{_WHITESPACE_CHARS}]+', ' ', 'g')"
    )
    return f"substr(lower(trim({collapsed}, ' ')), 1, 500)"


def clean_text_sql(text: str) -> str:
    return rf"trim(regexp_replace({text}, '[{_WHITESPACE_CHARS}\x80-\x{{10ffff}}]+', ' ', 'g'), ' ')"


def parse_day_first_date_sql(text: str) -> str:
    date_formats = "['%d/%m/%Y', '%d-%m-%Y', '%d.%m.%Y', '%Y-%m-%d']"
    return f"""
        CASE WHEN regexp_full_match({text}, '({_DATE_PATTERN})({_TIME_PATTERN})?') AND NOT contains({text}, '0000')
             THEN try_strptime(split_part({text}, ' ', 1), {date_formats})::DATE END"""


def normalized_path(raw_path: str) -> str:
    return f"""
        CASE WHEN starts_with({raw_path}, '/') THEN coalesce(nullif(list_reduce(
            string_split({raw_path}, '/'),
            lambda path, part: CASE WHEN part IN ('', '.') THEN path
                                    WHEN part = '..' THEN regexp_replace(path, '/[^/]*$', '')
                                    ELSE path || '/' || part END
        ), ''), '/') END"""
