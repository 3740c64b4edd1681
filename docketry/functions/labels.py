"""The court's category labels and the rules for classifying decisions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.functions.rows import first_match
from docketry.functions.text import fold, trim_spaces

# The court's time zone has a fixed UTC offset, with no daylight saving time.
COURT_UTC_OFFSET_HOURS = -3

# Decision types: raw source values, and the canonical values used in the cleaned tables.
RAW_PANEL = "Acórdão"
RAW_SINGLE_JUDGE = "Decisão monocrática"
PANEL = "ACORDAO"
SINGLE_JUDGE = "MONOCRATICA"
DECISION_TYPES = (PANEL, SINGLE_JUDGE)
_TYPE_BY_NORMALIZED_TEXT = {"ACORDAO": PANEL, "DECISAO MONOCRATICA": SINGLE_JUDGE}

# Areas of law. The crosswalk covers the civil chambers, so it contains only the first two.
CROSSWALK_AREAS = ("PUBLICO", "PRIVADO")
AREAS = ("PUBLICO", "PRIVADO", "CRIMINAL", "OUTROS")

# Keywords for inferring the area from a judicial body's name. The first matching entry is used.
_AREA_BY_KEYWORD = {
    "CRIMINAL": "CRIMINAL",
    "DIREITO PUBLICO": "PUBLICO",
    "DIREITO PRIVADO": "PRIVADO",
}

# Groups of appeal classes.
CLASS_GROUPS = (
    "APELACAO",
    "AGRAVO DE INSTRUMENTO",
    "OUTROS AGRAVOS",
    "REMESSA NECESSARIA",
    "OUTRAS CLASSES",
)
APPEAL, INTERLOCUTORY_APPEAL, OTHER_MOTIONS, MANDATORY_REVIEW, OTHER_CLASSES = (
    CLASS_GROUPS
)

# Quarantine reasons, in evaluation order.
INVALID_DATE = "DATA_MOVIMENTO_INVALIDA"
UNKNOWN_DECISION_TYPE = "TIPO_DECISAO_DESCONHECIDO"
MISSING_CLASS = "CLASSE_VAZIA"
UNMAPPED_CHAMBER = "CAMARA_FORA_DO_DEPARA"

# Keywords that identify post-reform and pre-reform chamber names.
CURRENT_CHAMBER_KEYWORD = "CAMARA DE DIREITO"
FORMER_CHAMBER_SUFFIX = "CAMARA CIVEL"

# Chamber types that require a crosswalk entry.
_CROSSWALK_CHAMBER_TYPES = ("CAMARA DE DIREITO PUBLICO", "CAMARA DE DIREITO PRIVADO")


def decision_type(raw_type: Column) -> Column:
    """Map a raw type to panel or single judge, ignoring case and accents; null for other types."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _TYPE_BY_NORMALIZED_TEXT.items() for item in pair)
    )
    # Fast path: nearly every row has one of the two standard spellings and needs no normalization.
    exact_match_rules = [
        (raw_type == RAW_PANEL, PANEL),
        (raw_type == RAW_SINGLE_JUDGE, SINGLE_JUDGE),
    ]
    return first_match(exact_match_rules, F.try_element_at(type_map, fold(raw_type)))


def class_group(case_class: Column) -> Column:
    """Map a normalized class to its group. An appeal with mandatory review counts as an appeal."""
    rules = [
        (case_class.startswith("APELA"), APPEAL),
        (case_class == "AGRAVO DE INSTRUMENTO", INTERLOCUTORY_APPEAL),
        (case_class.startswith("AGRAVO"), OTHER_MOTIONS),
        (case_class.isin("REMESSA NECESSARIA", "REEXAME NECESSARIO"), MANDATORY_REVIEW),
    ]
    return first_match(rules, OTHER_CLASSES)


def area_by_keyword(body: Column) -> Column:
    """Infer the area from keywords in a normalized body name, for bodies not in the crosswalk."""
    rules = [
        (body.contains(keyword), area) for keyword, area in _AREA_BY_KEYWORD.items()
    ]
    return first_match(rules, "OUTROS")


def chamber_key(body: Column) -> Column:
    """Return a current chamber's name without its parenthesized suffix, which is often truncated.

    Return null unless the body is a public-law or private-law chamber.
    """
    is_public, is_private = map(body.contains, _CROSSWALK_CHAMBER_TYPES)
    return F.when(is_public | is_private, trim_spaces(F.substring_index(body, "(", 1)))


def single_judge_flag(clean_type: Column) -> Column:
    """Return 1 for a single-judge decision and 0 otherwise, so that the mean is the rate."""
    return clean_type.eqNullSafe(SINGLE_JUDGE).cast("int")
