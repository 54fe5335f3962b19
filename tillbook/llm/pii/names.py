"""Per-script reference data for detecting common personal names and generating synthetic ones."""

from dataclasses import dataclass

FEMALE, MALE = "female", "male"


@dataclass(frozen=True)
class Script:
    """A script's alphabet, with its common given names and given/family name suffixes keyed by gender."""

    name: str
    consonants: str
    vowels: str
    given_names: dict[str, list[str]]
    given_endings: dict[str, list[str]]
    family_endings: dict[str, list[str]]
    female_family_name: str


def _by_gender(female: str, male: str) -> dict[str, list[str]]:
    return {FEMALE: female.split(), MALE: male.split()}


SCRIPTS = [
    Script(
        "Latin",
        consonants="bcdfghjklmnprstvz",
        vowels="aeiou",
        given_names=_by_gender(
            """Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma Fatima
            Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria
            María Marie Mary Monika Nathalie Olivia Patricia Priya Rachel Sabine Sarah Sofia Sophie Susan Ursula""",
            """Ahmed Alejandro Andreas Andrew Antonio Bob Carlos Charles Christopher Daniel David Edward François
            George Hans Henry Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel
            Mohammed Nicolas Pablo Paul Pedro Peter Philippe Pierre Richard Robert Stefan Steven Thomas William
            Wolfgang""",
        ),
        given_endings=_by_gender("ina ella etta iana issa", "bert ard ian fred ius"),
        family_endings=_by_gender("son er ley ford mann ez", "son er ley ford mann ez"),
        female_family_name="(?!)",
    ),
    Script(
        "Cyrillic",
        consonants="бвгдзклмнпрстф",
        vowels="аеиоу",
        given_names=_by_gender(
            "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
            "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Пётр Сергей",
        ),
        given_endings=_by_gender("ина ана ения", "имир ислав ей"),
        family_endings=_by_gender("ова ина ская", "ов ин ский"),
        female_family_name="[ая]$",
    ),
    Script(
        "Greek",
        consonants="βγδθκλμνπρτφχ",
        vowels="αεηιο",
        given_names=_by_gender(
            "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
            "Γεώργιος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
        ),
        given_endings=_by_gender("ία ίνα ούλα", "ιος άκης έας"),
        family_endings=_by_gender("οπούλου ίδου άκη", "όπουλος ίδης άκης"),
        female_family_name="[^ς]$",
    ),
]

# Honorifics keyed by implied gender. Each may be followed by a full stop.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Mlle Señora Señorita Sra Srta госпожа Госпожа г-жа κυρία Κυρία".split(),
    MALE: "Mr Sir Herr Herrn Monsieur Señor Sr господин Господин г-н κύριος Κύριος".split(),
    None: "Dr Prof Professor".split(),
}
# Surname particles that may appear between the parts of a name.
PARTICLES = "van von de del da di".split()
