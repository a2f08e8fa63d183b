"""Common personal names by script and gender, used for name detection and surrogate generation."""

from __future__ import annotations

from typing import NamedTuple


class NameStyle(NamedTuple):
    """A pool of interchangeable names. Once it is exhausted, new names are generated from ``syllables`` and ``ending``.

    ``pattern`` matches other lowercase names of the same style. Given-name styles have a ``gender``, and match an
    unlisted name only if a title indicated that gender.
    """

    names: str
    syllables: str
    ending: str
    pattern: str
    gender: str | None = None


_LATIN_SYLLABLES = (
    "ba be da do fe ga ha jo ka le li lo ma mi na no pe ra ri ro sa se ta to va vi"
)
_CYRILLIC_SYLLABLES = "ба бе ва во да до за ка ко ла ле ми на но ра ро са се та то"
_GREEK_SYLLABLES = "βα γε δα δη θε κα κο λα λε μα μι να νι πα πε ρα σα τα"

NAME_STYLES = (
    # Given names: female, then male.
    NameStyle(
        "Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Claudia Elizabeth Emily Emma Fatima Hannah Helga "
        "Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lucía Margaret Maria María Marie Mary Monika "
        "Nathalie Olivia Patricia Priya Rachel Sabine Sarah Sophie Susan Ursula "
        "Aisha Angela Deborah Elena Giulia Ingrid Lisa Mei Melissa Michelle Nancy Nicole Rebecca Sandra Stephanie",
        _LATIN_SYLLABLES,
        "lina",
        r"\p{IsLatin}",
        "female",
    ),
    NameStyle(
        "Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Christopher Daniel David François George Hans Henry "
        "Jacques James Javier John José Joseph Juan Jürgen Klaus Manuel Matthew Michael Miguel Mohammed Nicolas Oliver "
        "Paul Peter Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang "
        "Anthony Brian Edward Eric Giovanni Hiroshi Ibrahim Jason Jonathan Kenneth Kevin Luis Omar Steven Wei",
        _LATIN_SYLLABLES,
        "bert",
        r"\p{IsLatin}",
        "male",
    ),
    NameStyle(
        "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        _CYRILLIC_SYLLABLES,
        "мила",
        r"\p{IsCyrillic}",
        "female",
    ),
    NameStyle(
        "Александр Алексей Андрей Владимир Дмитрий Иван Игорь Максим Михаил Николай Павел Сергей",
        _CYRILLIC_SYLLABLES,
        "слав",
        r"\p{IsCyrillic}",
        "male",
    ),
    NameStyle(
        "Αγγελική Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
        _GREEK_SYLLABLES,
        "νίκη",
        r"\p{IsGreek}",
        "female",
    ),
    NameStyle(
        "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        _GREEK_SYLLABLES,
        "κλής",
        r"\p{IsGreek}",
        "male",
    ),
    # Family names. Cyrillic and Greek surnames have gendered endings: female, then male.
    NameStyle(
        "Волкова Зайцева Козлова Лебедева Морозова Новикова Орлова Соколова",
        _CYRILLIC_SYLLABLES,
        "нова",
        "[ая]$",
    ),
    NameStyle(
        "Волков Зайцев Козлов Лебедев Морозов Новиков Орлов Соколов",
        _CYRILLIC_SYLLABLES,
        "нов",
        r"\p{IsCyrillic}",
    ),
    NameStyle(
        "Αλεξίου Βλάχου Καρρά Λαμπράκη Μακρή Σταθοπούλου",
        _GREEK_SYLLABLES,
        "πούλου",
        "[αάηήυύ]$",
    ),
    NameStyle(
        "Βλάχος Καρράς Λαμπράκης Μακρής Σταθόπουλος Φωτιάδης",
        _GREEK_SYLLABLES,
        "δάκης",
        r"\p{IsGreek}",
    ),
    NameStyle(
        "Abbott Barton Becker Bennett Blanc Brandt Carver Castillo Dalton Delgado Dumont Ellison Fleming Fournier "
        "Garnier Hartmann Hayes Herrera Holt Keller Lambert Lindner Marsh Medina Mercer Molina Norton Ortega Parrish "
        "Perrin Quinn Ramsey Renard Roth Sawyer Serrano Thornton Vega Vogel Whitman",
        _LATIN_SYLLABLES,
        "son",
        "",
    ),
)
GIVEN_NAMES = [
    name for style in NAME_STYLES if style.gender for name in style.names.split()
]
# Honorifics, as regular expressions.
GENDERED_TITLES = {
    "female": r"Mrs\.?|Ms\.?|Frau|Madame|Mme|Señora|Sra\.|Госпожа|Κυρία",
    "male": r"Mr\.?|Herrn?|Monsieur|Señor|Господин|Κύριος",
}
TITLES = (*GENDERED_TITLES.values(), r"Dr\.?", r"Prof\.")
# Surname particles, which are part of the family name that follows them.
PARTICLES = (
    "bin",
    "da",
    "de",
    "de la",
    "del",
    "di",
    "du",
    "van",
    "van den",
    "van der",
    "von",
    "von der",
)
# Stop words that are often capitalized in headlines and at the start of sentences. Never treated as names.
FUNCTION_WORDS = (
    "and are as at but by for from he her his if in is it its not of on or our she that the their they this to was we "
    "were with you das dem den der die ein eine und le les un une et el la las los una"
).split()
