"""Regex templates for parsing rule requests written in English.

A clause must match a template in full. This binds every number to its adjacent comparison, and ensures that a clause
with extra content, such as a condition or a second number, is rejected rather than partially parsed.
"""

from string import Formatter

from tableaudit.functions.sql import literal, record

_NUMBER = r"[+-]?(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?"
_NAME = r"[\p{L}\p{N}_]++(?:[.-][\p{L}\p{N}_]++)*+"
_PROHIBITION = "(?:(?:must|should|shall|may|can|does|do|will) ?(?:not|never)|(?:must|should|ca|does|do|wo)n't|never)"
_OBLIGATION = "(?:(?:must|should|shall|has to|have to|needs? to|(?:may|can) only)(?: always| only)?)"
# Without 'one of', values must be uppercase or quoted to distinguish them from phrases like 'empty or positive'.
_CODE = r"""(?:(?!(?:null|missing|empty|blank)\b)(?-i:[A-Z][A-Z0-9_]*+)|'[^\s,']++'|"[^\s,"]++")"""

# Template slots, each with one capture group.
_SLOTS = {
    "column": rf"(?:(?:the|an?|each|every|all) )?(?:column |field )?({_NAME}(?: {_NAME}){{0,2}}?)",
    "low": f"({_NUMBER}|zero)",
    "high": f"({_NUMBER}|zero)",
    "threshold": f"({_NUMBER})",
    "percent": f"({_NUMBER}) ?(?:%|per ?cent)",
    "values": r"([^\s,]++(?:(?:,? or |, ?)[^\s,]++)*+)",
    "missing_percent": f"({_NUMBER}) ?(?:%|per ?cent)",
    "codes": rf"({_CODE}(?:, ?{_CODE})*,? or {_CODE})",
    "positive": "(positive|(?:above|greater than|more than) (?:zero|0))",
    "parent": rf"({_NAME})",
}
# Non-capturing synonym groups used in the templates.
_SYNONYMS = {
    "must": _OBLIGATION,
    "never": _PROHIBITION,
    "be": f"(?:is(?: always)?|are(?: always)?|stays|{_OBLIGATION} (?:be|stay|remain|lie))",
    "not_be": f"(?:(?:is|are) (?:not|never)|{_PROHIBITION} (?:be|go(?:es)?|drops?|falls?|rises?))",
    "forbid": "(?:(?:there (?:must|should) be |allow |accept )?no|(?:do not|don't|never) allow|flag|reject|forbid)",
    "missing": "(?:null|missing|empty|blank)",
    "filled": "(?:filled(?: in)?|populated|present|complete|set|non-null)",
    "above": "(?:above|over|(?:more|greater|higher|larger) than)",
    "below": "(?:below|under|(?:less|lower|smaller) than)",
    "rows": "(?:rows?|records?)",
}

RULE_TEMPLATES = {
    "SIZE_GREATER_THAN": (
        "(?:expect|require|there {must} be) {above} {threshold} {rows}",
        "the (?:table|load|batch|dataset) {must} (?:have|bring|contain|hold) {above} {threshold} {rows}",
        "{forbid} a (?:table|load|batch) (?:of|with) {threshold} {rows} or (?:fewer|less)",
    ),
    "NON_NEGATIVE": (
        "{column} (?:{not_be} (?:negative|{below} zero)|{be} (?:non-?negative|zero or (?:more|above|positive)))",
        "{forbid} (?:an? )?(?:minus signs? in|negative (?:values|numbers) in|negative) {column}",
    ),
    "COMPLETENESS": (
        "{column} (?:{not_be} {missing}|{be} (?:mandatory|required|{filled}|not {missing}))",
        "{column} {never} (?:contain|have) nulls",
        "{forbid} (?:an? )?(?:(?:nulls|{missing} values) in|{missing}) {column}(?: at all)?",
        "{never} leave {column} {missing}",
        "(?:every|each|all) {rows} (?:needs?|{must} have) {column}",
        "keep {column} {filled} (?:at least )?{percent} of the time",
        "at least {percent} of (?:the |all )?{rows} (?:needs?|{must} have) {column}",
        "{column} {be} (?:at least )?{percent} {filled}",
        "(?:at most|no more than|up to) {missing_percent} of {column} (?:may|can) be {missing}",
        "a few {missing} {column} are fine, down to a share of {threshold}",
    ),
    "UNIQUENESS": (
        "{column} (?:{be} (?:unique|distinct)|{never} (?:repeats?|(?:contain|have) duplicates))",
        "{column} (?:appears|occurs|{must} (?:appear|occur)) (?:only )?once",
        "no two {rows} (?:may |can |should )?(?:share|have the same) {column}",
        "{forbid} (?:(?:repeats|duplicates|duplicate values) (?:of|in)|duplicated?|repeated) {column}",
    ),
    "RANGE": (
        "{column} {be} (?:between {low} and {high})",
        "keep {column} between {low} and {high}",
    ),
    "MAX_VALUE": (
        "(?:the (?:largest|highest) )?{column} (?:{not_be} {above}|{never} exceeds?) {high}",
        "{column} (?:{be} (?:at most|no {above}|<=)|<=) {high}",
        "the (?:ceiling|maximum|upper limit) (?:for|of|on) {column} is {high}",
        "cap {column} at {high}",
        "cap {column}(?: at (?:what it is now|its current maximum))?",
        "{forbid} {column} {above} {high}",
    ),
    "MIN_VALUE": (
        "(?:the (?:smallest|lowest) )?{column} (?:{not_be} {below}|{be} (?:at least|no {below}|>=)) {low}",
        "{column} (?:>= {low}|{be} {positive})",
        "the (?:floor|minimum|lower limit) (?:for|of|on) {column} is {low}",
        "(?:set|put) a (?:floor|minimum) of {low} (?:on|for|under) {column}",
        "(?:set|put) a (?:floor|minimum) (?:on|for|under) {column}",
        "{forbid} {column} {below} {low}",
    ),
    "DOMAIN": (
        "{column} {be} (?:one of|either):? {values}",
        "{column} {be} {codes}",
        "(?:accept|allow) only {values} (?:in|for|as) {column}",
        "(?:limit|restrict) {column} to the (?:list|values) {values}",
    ),
    "FOREIGN_KEY": (
        "{column} (?:{must} (?:exist in|refer to|reference)|exists in|refers to|references) {parent}",
    ),
}
# Placeholder type for clauses that inherit their rule type from a previous rule.
LIKE_EARLIER = "LIKE_EARLIER"
_PREVIOUS_RULE_TEMPLATES = (
    "(?:check|treat|validate) {column} (?:like last time|as before|as usual|again)",
)

_PREAMBLE = r"(?:please|new rule|from now on|for the \S+ (?:audit|review)|(?:make sure|ensure|check that)(?: that)?)"
_WARNING = r",? \(?(?:just warn|only warn|warn(?:ing)? only|as a warning)\)?"
# Two properties may share a subject and a severity level, as in 'id must be unique and positive'.
_PROPERTY = "(?:unique|distinct|positive|non-?negative|mandatory|required|{filled}|not {missing})".format(
    **_SYNONYMS
)
_TWO_PROPERTIES = rf"(?i)^(.+? {_SYNONYMS['be']}) ({_PROPERTY}) and ({_PROPERTY})((?:{_WARNING})?[.! ]*)$"
# Split on 'and' only when it is followed by a full sentence.
_CLAUSE_SEPARATOR = (
    rf"(?i)\s*[;\n]\s*|,?\s+and\s+(?!{_PROPERTY}{_WARNING})(?=[^\s\d+-]\S*\s+\S+\s+\S)"
)
_CLAUSE_BOILERPLATE = rf"(?i)^(?:{_PREAMBLE}[ ,:–-]+)*|(?:{_WARNING})?[.! ]*$"


def split_clauses(request: str) -> str:
    """Split a request into clauses, one per rule."""
    parts = f"transform(split({request}, {literal(_CLAUSE_SEPARATOR)}), part -> trim(regexp_replace(part, r'\\s+', ' ')))"
    subclauses = f"split(regexp_replace(part, {literal(_TWO_PROPERTIES)}, {literal('$1 $2$4;$1 $3$4')}), ';')"
    return f"array_remove(flatten(transform({parts}, part -> {subclauses})), '')"


def forbids_blanks(clause: str) -> str:
    """Check whether a completeness clause forbids blank or empty strings in addition to nulls."""
    return f"{clause} RLIKE {literal(r'(?i)(?<![^ ])(?:blank|empty)\b')}"


def parse_level(clause: str) -> str:
    return f"IF({clause} RLIKE {literal(f'(?i){_WARNING}[.! ]*$')}, 'WARNING', 'ERROR')"


def normalize_clause(clause: str) -> str:
    """Strip the preamble, severity suffix and trailing punctuation from a clause."""
    return f"regexp_replace({clause}, {literal(_CLAUSE_BOILERPLATE)}, '')"


def parse_clause(clause: str) -> str:
    """Parse a normalized clause into `rule_type` and slot values using the first matching template, or null if none."""
    cases = []
    for rule_type, templates in (
        RULE_TEMPLATES | {LIKE_EARLIER: _PREVIOUS_RULE_TEMPLATES}
    ).items():
        for template in templates:
            pattern = literal(f"(?iu)^{template.format(**_SLOTS, **_SYNONYMS)}$")
            slot_names = [
                name for _, name, _, _ in Formatter().parse(template) if name in _SLOTS
            ]
            captures = {
                name: f"regexp_extract({clause}, {pattern}, {group})"
                for group, name in enumerate(slot_names, 1)
            }
            slots = dict.fromkeys(_SLOTS, "string(NULL)") | captures
            cases.append(
                f"WHEN {clause} RLIKE {pattern} THEN {record(rule_type=literal(rule_type), **slots)}"
            )
    return f"CASE {' '.join(cases)} END"


def parse_slot_number(slot: str) -> str:
    return f"IF(lower({slot}) = 'zero', 0D, try_cast(replace({slot}, ',') AS double))"


def parse_slot_values(slot: str) -> str:
    return f"""transform(split({slot}, '(?i),? or |, ?'), value -> btrim(value, {literal('"' + "'")}))"""
