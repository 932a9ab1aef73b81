"""The patient-record layout: column names, workbook headers, roles and types.

Every job derives its column lists from a :class:`Layout`. The built-in
:data:`CLINICAL_LAYOUT` describes the embolism-risk intake record; a layout can
also be read from a ``column_spec`` table (one row per column with
``column_name``, ``position``, ``header``, ``role`` and ``bronze_type``) with
:func:`layout_from_table`. A layout is schema metadata (tens of rows), so it
is collected to the driver once and turned into column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ColumnDef:
    name: str
    header: str
    role: str
    bronze_type: str


# The 45 record columns in layout order: table column name, workbook header,
# role and bronze type.
_CLINICAL_COLUMNS = [
    ("Frecuencia_respiratoria", "Frecuencia respiratoria", "measure", "bigint"),
    ("Presion_sistolica", "Presión sistólica", "measure", "bigint"),
    ("Presion_diastolica", "Presión diastólica", "measure", "bigint"),
    ("Saturacion_de_la_sangre", "Saturación de la sangre", "measure", "double"),
    ("Frecuencia_cardiaca", "Frecuencia cardíaca", "measure", "bigint"),
    ("WBC", "WBC", "measure", "double"),
    ("HB", "HB", "measure", "string"),
    ("PLT", "PLT", "measure", "string"),
    ("Fumador", "Fumador", "flag", "double"),
    ("Bebedor", "Bebedor", "flag", "bigint"),
    ("Cirugia_reciente", "Procedimiento Quirurgicos / Traumatismo Grave en los últimos 15 dias", "flag", "double"),
    ("Inmovilidad_de_M_inferiores", "Inmovilidad de M inferiores", "flag", "bigint"),
    ("Viaje_prolongado", "Viaje prolongado", "flag", "double"),
    ("TEP___TVP_Previo", "TEP - TVP Previo", "flag", "double"),
    ("Malignidad", "Malignidad", "flag", "bigint"),
    ("Disnea", "Disnea", "flag", "bigint"),
    ("Dolor_toracico", "Dolor toracico", "flag", "bigint"),
    ("Tos", "Tos", "flag", "bigint"),
    ("Hemoptisis", "Hemoptisis", "flag", "string"),
    ("Sintomas_disautonomicos", "Síntomas disautonomicos", "flag", "string"),
    ("Edema_de_M_inferiores", "Edema de M inferiores", "flag", "bigint"),
    ("Crepitaciones", "Crepitaciones", "flag", "bigint"),
    ("Sibilancias", "Sibilancias", "flag", "string"),
    ("Soplos", "Soplos", "flag", "string"),
    ("Derrame", "Derrame", "flag", "string"),
    ("Hematologica", "Hematologica", "disease", "string"),
    ("Cardiaca", "Cardíaca", "disease", "string"),
    ("Enfermedad_coronaria", "Enfermedad coronaria", "disease", "double"),
    ("Diabetes_Mellitus", "Diabetes Mellitus", "disease", "bigint"),
    ("Endocrina", "Endocrina", "disease", "string"),
    ("Gastrointestinal", "Gastrointestinal", "disease", "string"),
    ("Hepatopatia_cronica", "Hepatopatía crónica", "disease", "string"),
    ("Hipertension_arterial", "Hipertensión arterial", "disease", "bigint"),
    ("Neurologica", "Neurológica", "disease", "string"),
    ("Pulmonar", "Pulmonar", "disease", "string"),
    ("Renal", "Renal", "disease", "string"),
    ("Trombofilia", "Trombofilia", "disease", "string"),
    ("Urologica", "Urológica", "disease", "string"),
    ("Vascular", "Vascular", "disease", "string"),
    ("VIH", "VIH", "disease", "double"),
    ("Edad", "Edad", "age", "bigint"),
    ("Genero", "Género", "category", "string"),
    ("Otra_Enfermedad", "Otra Enfermedad", "derived", "string"),
    ("Fiebre", "Fiebre", "threshold", "double"),
    ("TEP", "TEP", "label", "bigint"),
]

# Text measures written with a decimal comma, and the typing slips repaired
# before a text column is parsed: (column, wrong text, right text).
DECIMAL_COMMA_COLUMNS = ("HB", "PLT")
TYPO_REPAIRS = (("PLT", "OO", "00"), ("Hemoptisis", "N0", "0"))
# Text flags parsed as integers rather than mapped from yes/no words.
INTEGER_TEXT_FLAGS = ("Hemoptisis",)
# Words that mean "no" in a yes/no flag, after lowercasing and trimming.
FALSE_WORDS = ("0", "no", "ni", "n")
# Gender letters and the digit each becomes before the integer parse.
CATEGORY_LETTERS = (("m", "1"), ("f", "0"))
# Fever: at or above this temperature (degrees C), or equal to 1, means fever.
FEVER_THRESHOLD = 38.0
# Unit unification: (column, multiplier, values strictly between 0 and bound are scaled).
UNIT_RESCALES = (("Saturacion_de_la_sangre", 100.0, 1.0), ("WBC", 1000.0, 1000.0), ("PLT", 1000.0, 1000.0))
# The layout header that maps to a fixed column name instead of the derived one.
HEADER_OVERRIDES = (("Procedimiento Quirurgicos / Traumatismo Grave en los últimos 15 dias", "Cirugia_reciente"),)


@dataclass(frozen=True)
class Rules:
    """Choices where the original behaviour of the pipeline is debatable.

    ``COMPAT`` (the default everywhere) reproduces it: a missing or blank
    yes/no word reads as yes, a missing fever reading as fever, and outliers
    are judged before units are unified (so a saturation written as a
    fraction is treated as an outlier). ``CORRECTED`` leaves missing words
    missing (the mode imputation then fills them), reads a missing fever as
    no fever, and unifies units before fitting and applying the fences.
    """

    missing_word_flag: int | None = 1
    missing_fever: int = 1
    rescale_before_outliers: bool = False


COMPAT = Rules()
CORRECTED = Rules(missing_word_flag=None, missing_fever=0, rescale_before_outliers=True)


@dataclass(frozen=True)
class Layout:
    columns: tuple[ColumnDef, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def role(self, *roles: str) -> list[str]:
        return [c.name for c in self.columns if c.role in roles]

    def type_of(self, name: str) -> str:
        for c in self.columns:
            if c.name == name:
                return c.bronze_type
        raise KeyError(name)

    @property
    def measures(self) -> list[str]:
        return self.role("measure")

    @property
    def flags(self) -> list[str]:
        """The clinical yes/no columns, diseases included."""
        return self.role("flag", "disease")

    @property
    def diseases(self) -> list[str]:
        return self.role("disease")

    @property
    def word_flags(self) -> list[str]:
        """Text flags mapped from yes/no words."""
        return [c for c in self.flags if self.type_of(c) == "string" and c not in INTEGER_TEXT_FLAGS]

    @property
    def integer_text_flags(self) -> list[str]:
        return [c for c in self.flags if self.type_of(c) == "string" and c in INTEGER_TEXT_FLAGS]

    @property
    def text_flags(self) -> list[str]:
        return [c for c in self.flags if self.type_of(c) == "string"]

    @property
    def age(self) -> str:
        return self.role("age")[0]

    @property
    def category(self) -> str:
        return self.role("category")[0]

    @property
    def derived(self) -> str:
        return self.role("derived")[0]

    @property
    def threshold(self) -> str:
        return self.role("threshold")[0]

    @property
    def label(self) -> str:
        return self.role("label")[0]

    @property
    def banded(self) -> list[str]:
        """Columns replaced by band codes in gold: the measures, then age."""
        return self.measures + [self.age]

    @property
    def feature_slots(self) -> list[str]:
        """The 45 feature slots in model order.

        The numeric slots (measures, then age) come first; then the flags, the
        derived comorbidity flag, the recent-surgery flag a second time, the
        threshold flag and the category code.
        """
        return self.banded + self.flags + [self.derived, "Cirugia_reciente", self.threshold, self.category]

    @property
    def numeric_slots(self) -> list[str]:
        return self.banded

    @property
    def flag_slots(self) -> list[str]:
        return self.feature_slots[len(self.banded):]

    @property
    def feature_columns(self) -> list[str]:
        """Distinct columns feeding the model (the surgery flag counted once)."""
        seen: list[str] = []
        for c in self.feature_slots:
            if c not in seen:
                seen.append(c)
        return seen

    def header_map(self) -> dict[str, str]:
        return {c.header: c.name for c in self.columns}


CLINICAL_LAYOUT = Layout(tuple(ColumnDef(*c) for c in _CLINICAL_COLUMNS))

_MAX_LAYOUT_COLUMNS = 10_000


def layout_from_table(column_spec: DataFrame) -> Layout:
    """Build a layout from a ``column_spec`` DataFrame, ordered by position."""
    rows = column_spec.select("column_name", "header", "role", "bronze_type", "position").limit(_MAX_LAYOUT_COLUMNS + 1).collect()
    if len(rows) > _MAX_LAYOUT_COLUMNS:
        raise ValueError("column_spec holds more columns than a layout allows")
    rows = sorted(rows, key=lambda r: r["position"])
    return Layout(tuple(ColumnDef(r["column_name"], r["header"], r["role"], r["bronze_type"]) for r in rows))
