"""PII detection rules: validated patterns, candidate patterns and weak-supervision labelers.

A labeler takes one candidate, a `find_matches` result with its `kind`. It votes 1 for PII, -1 for
not PII, or 0 to abstain. Patterns use Java regex syntax. Their lookbehinds and possessive
quantifiers do not change the matches; they prevent quadratic time and stack overflows on long runs.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    isnotnull,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from kerbtime.llm.spans import find_matches

# Gazetteers: common English, German, French and Spanish names, and words that are not names.
GIVEN_NAMES = (
    "Alice Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Camille Carlos Carmen Catherine "
    "Charles Christian Christine Claire Claudia Daniel David Elena Elizabeth Emily Emma Francisco "
    "François George Hans Helen Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica "
    "John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Louis Lucía Luis Manuel "
    "Margaret Maria María Marie Mary Matthew Michael Michel Miguel Monika Nathalie Nicolas "
    "Patricia Paul Pedro Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan "
    "Susan Thomas Ursula William Wolfgang"
).split()
FAMILY_NAMES = (
    "Anderson Bauer Becker Bernard Brown Clark Davies Davis Díaz Dubois Dupont Durand Evans "
    "Fernández Fischer García Gómez González Harris Hernández Hoffmann Jackson Johnson Jones Koch "
    "Laurent Lee Lefebvre Leroy Lewis López Martin Martínez Meyer Miller Moore Moreau Müller "
    "Pérez Petit Richter Roberts Robinson Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor "
    "Thompson Wagner Walker Weber Williams Wilson Wright"
).split()
STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
).split()
PUBLIC_WORDS = (
    "Airport Bank Bridge City College Commons Company County Department Foundation General Hall "
    "Hospital Hotel Inc Institute Library Licence License Ltd Museum National New North Park "
    "Public River Saint San School South States Station The This United University Version"
).split()
TITLES = "Dear Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora Sr Sra".split()


def _any_of(*alternatives: str) -> str:
    return f"(?:{'|'.join(alternatives)})"


_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|\G){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
_DIGIT_RUN = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_VALID_IP = rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"
_NAME = r"\p{Lu}\p{Ll}++"
_GIVEN = _any_of(*GIVEN_NAMES)


def _digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def _passes_luhn(text: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = transform(split(reverse(_digits(text)), ""), weight_digit)
    return (
        aggregate(weighted_digits, lit(0), lambda total, value: total + value) % 10 == 0
    )


def _is_card(text: Column) -> Column:
    return when(length(_digits(text)).between(12, 19), _passes_luhn(text)).otherwise(
        False
    )


def _is_iban(text: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(replace(text, lit(" ")), "^(....)(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


@dataclass(frozen=True)
class ValidatedPattern:
    """A regex with a validator (`holds`) and a character that every match contains (`needs`)."""

    pattern: str
    holds: Callable[[Column], Column]
    needs: str = ""

    def matches(self, text: Column) -> Column:
        """Return the matches that pass validation. Substrings of failed matches are not retried."""
        all_matches = find_matches(text, self.pattern)
        valid_matches = F.filter(all_matches, lambda match: self.holds(match["text"]))
        return when(text.contains(self.needs), valid_matches).otherwise(array())


VALIDATED_PATTERNS = {
    "email": ValidatedPattern(_EMAIL, isnotnull, "@"),
    "ip": ValidatedPattern(_IP, lambda text: text.rlike(_VALID_IP)),
    "card": ValidatedPattern(_DIGIT_RUN, _is_card),
    "phone": ValidatedPattern(
        _PHONE, lambda text: length(_digits(text)).between(9, 15), "+"
    ),
}

# Deliberately permissive. Validated kinds are also voted on, to help measure labeler agreement.
CANDIDATE_PATTERNS = {
    "email": _EMAIL,
    "ip": _IP,
    "phone": _PHONE,
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "birth_date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
    "local_phone": r"(?:\([0-9]{2,4}\) ?|[0-9]{2,3}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![ -][0-9])",
    "account": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?|[0-9](?:[ -]?[0-9]){8,18}",
    "address": rf"[0-9]{{1,5}} (?:{_NAME} ){{1,3}}{_any_of(*STREET_TYPES)}",
    "person": (
        rf"(?=(?<first>{_NAME}) (?!\k<first>\b)\p{{Lu}})(?!{_any_of(*TITLES)} )"
        rf"(?:(?:{_GIVEN} ){{1,2}}|{_NAME} (?!{_GIVEN} \p{{Lu}}))"
        rf"(?:\p{{Lu}}\. )?{_NAME}(?:-{_NAME})?"
    ),
    "secret": r"(?<![_-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
    "spelled_email": (
        r"[\w.+-]{1,64}+(?: at | ?[\[(]at[\])] ?)[\w-]{1,63}+"
        r"(?:(?: dot | ?[\[(]dot[\])] ?)[\w-]{1,63}+){1,8}"
    ),
}


def has_digit_or_at_sign(text: Column) -> Column:
    """Check for a digit or `@`. Most prose has neither and can skip most regex scans."""
    return text.rlike("[0-9@]")


def find_candidate_spans(text: Column, has_digit_or_at: Column) -> Column:
    """Return candidate PII spans with their `kind`, given `has_digit_or_at_sign(text)`."""
    digit_or_at_kinds = [
        kind for kind in CANDIDATE_PATTERNS if kind not in ("person", "spelled_email")
    ]
    has_spelled_dot = (
        text.contains(" dot ") | text.contains("dot]") | text.contains("dot)")
    )
    return concat(
        _scan(text, has_digit_or_at, digit_or_at_kinds),
        _scan(text, text.rlike(rf"{_NAME} \p{{Lu}}"), ["person"]),
        _scan(text, text.contains("dot") & has_spelled_dot, ["spelled_email"]),
    )


def _scan(text: Column, prefilter: Column, kinds: list[str]) -> Column:
    def with_kind(match: Column) -> Column:
        kind_exprs = (
            when(match["text"].rlike(f"^(?:{CANDIDATE_PATTERNS[kind]})$"), kind)
            for kind in kinds
        )
        return match.withField("kind", coalesce(*kind_exprs))

    combined_pattern = _any_of(*map(CANDIDATE_PATTERNS.get, kinds))
    matches = find_matches(
        text, rf"(?<![\p{{L}}0-9]){combined_pattern}(?![\p{{L}}0-9])"
    )
    return when(prefilter, transform(matches, with_kind)).otherwise(array())


Labeler = Callable[[Column], Column]


def _make_pattern_labeler(
    field: str, patterns: Mapping[str, str], match_vote: int, no_match_vote: int = 0
) -> Labeler:
    """Build a labeler that matches `field` against a per-kind regex, abstaining on other kinds."""

    def vote(candidate: Column) -> Column:
        votes = (
            when(
                candidate["kind"] == kind,
                when(candidate[field].rlike(pattern), match_vote).otherwise(
                    no_match_vote
                ),
            )
            for kind, pattern in patterns.items()
        )
        return coalesce(*votes, lit(0))

    return vote


def _preceding_cue_pattern(words: str) -> str:
    """Build a regex for a cue word followed by up to two short words at the end of the context."""
    return rf"(?iu)(?<!\p{{L}})(?:{words})(?:[\W_]+\p{{L}}{{1,6}}){{0,2}}\W*$"


def _vote_checksum(candidate: Column) -> Column:
    text = candidate["text"]
    is_valid = (
        when(candidate["kind"] != "account", None)
        .when(text.rlike("^[A-Z]{2}[A-Z0-9 ]+$"), _is_iban(text))
        .when(length(_digits(text)) >= 12, _is_card(text))
    )
    return coalesce(2 * is_valid.cast("int") - 1, lit(0))


def _vote_placeholder(candidate: Column) -> Column:
    is_placeholder = candidate["text"].rlike(
        r"^\W?(\w)(?:\W*+\2)++$|123456789|(?i:xxxx)"
    )
    return -is_placeholder.cast("int")


def _vote_impersonal_cue(candidate: Column) -> Column:
    cue = "build|checksum|commit|hash|invoice|isbn|md5|order|published|serial|sha[0-9]*|version"
    return -candidate["before"].rlike(_preceding_cue_pattern(cue)).cast("int")


def _vote_inside_token(candidate: Column) -> Column:
    extends_left = candidate["before"].rlike(r"(?:/|[0-9][.,])\z")
    extends_right = candidate["after"].rlike(r"^(?:/|[.,][0-9])")
    return -(extends_left | extends_right).cast("int")


_STRICT_PATTERNS = {
    "email": r"\.[A-Za-z]{2,}$",
    "ip": _VALID_IP,
    "phone": r"^(?:\D*+[0-9]){9,15}$",
    "national_id": r"^(?!000|666|9)...-(?!00)..-(?!0000)",
    "local_phone": r"^\(|^0|^[2-9]..([.-])...\1",
    "spelled_email": r"dot\W+(?:[a-z]{2}|com|edu|gov|info|net|org)$",
}
_DISTINCTIVE_PATTERNS = {
    "account": r"^[A-Z]|^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
    "secret": r"^(?>.*?[a-z][0-9]*+[A-Z]){3}",
}
_KNOWN_PARTS = {
    "email": r"(?i)@(?:gmail|gmx|hotmail|icloud|mail[0-9]*|outlook|proton|yahoo)\.",
    "spelled_email": r"(?i)\b(?:gmail|gmx|hotmail|icloud|outlook|proton|yahoo)\b",
    "secret": r"^(?:AKIA|AIza|gh[opsu]_|glpat-|sk[_-]|xox[abp]-)",
    "address": rf" {_any_of(*STREET_TYPES)}$",
}
_PUBLIC_PARTS = {
    "email": r"(?i)^(?:admin|info|no-?reply|sales|support|webmaster)@",
    "ip": r"^(?:0|10|127|192\.168|255)\.",
    "local_phone": r"^\(?8(?:00|55|66|77|88)",
    "person": rf"(?<!\p{{L}}){_any_of(*PUBLIC_WORDS, *STREET_TYPES)}(?!\p{{L}})",
}
_MAIL_CUE = _preceding_cue_pattern("contact|correo|courriel|e-?mail|write")
_PHONE_CUE = _preceding_cue_pattern(
    "call|cell|fax|mobile|phone|t[eé]l|t[eé]l[eé](?:fono?|phone)"
)
_CUES = {
    "email": _MAIL_CUE,
    "spelled_email": _MAIL_CUE,
    "ip": _preceding_cue_pattern("client|host|ip"),
    "phone": _PHONE_CUE,
    "local_phone": _PHONE_CUE,
    "national_id": _preceding_cue_pattern("national id|social security|ssn|tax id"),
    "birth_date": _preceding_cue_pattern(
        "birth|birthday|born|dob|geboren|nacid[ao]|née?"
    ),
    "account": _preceding_cue_pattern(
        "account|card|carte|compte|cuenta|iban|karte|konto|passport|tarjeta"
    ),
    "address": _preceding_cue_pattern("address|adresse|dirección|lives?|living|ship"),
    "person": rf"(?<!\p{{L}})(?:{_any_of(*TITLES)}\.?|(?i:name is|name:|regards,|signed by))\s+$",
    "secret": _preceding_cue_pattern("bearer|credentials?|key|password|secret|token"),
}

LABELERS: dict[str, Labeler] = {
    "regex: strict form": _make_pattern_labeler("text", _STRICT_PATTERNS, 1, -1),
    "regex: telling form": _make_pattern_labeler("text", _DISTINCTIVE_PATTERNS, 1),
    "regex: check digits": _vote_checksum,
    "regex: filler": _vote_placeholder,
    "gazetteer: given name": _make_pattern_labeler(
        "text", {"person": f"^{_GIVEN} "}, 1
    ),
    "gazetteer: family name": _make_pattern_labeler(
        "text", {"person": f"[ -]{_any_of(*FAMILY_NAMES)}$"}, 1
    ),
    "gazetteer: known part": _make_pattern_labeler("text", _KNOWN_PARTS, 1),
    "gazetteer: public part": _make_pattern_labeler("text", _PUBLIC_PARTS, -1),
    "context: personal cue": _make_pattern_labeler("before", _CUES, 1),
    "context: impersonal cue": _vote_impersonal_cue,
    "context: inside a token": _vote_inside_token,
}

# Classifier features in addition to the votes and the kind, as (field, regex) pairs.
TRAITS = {
    "value of a field": ("before", r"""[:=]\s*["']?$"""),
    "quoted": ("after", r"""^["']"""),
    "starts a sentence": ("before", r"[.!?]\s+$|\n\z"),
    "hexadecimal": ("text", r"^(?=.*[a-f])[0-9a-f]++$"),
}
