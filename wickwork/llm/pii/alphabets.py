"""Word lists and alphabets for PII detection and surrogate generation."""

# Common given names that aren't also ordinary words, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Ana Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel "
    "Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria Marie Mary Monika Olivia Patricia Priya Sarah "
    "Sofia Sophie Susan Ursula",
    (
        "Latin",
        "male",
    ): "Ahmed Andrew Antonio Carlos Charles Daniel David Diego François George Hans Jacques James "
    "Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed Nicolas Pablo Paul Peter Pierre "
    "Richard Robert Stefan Thomas William",
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]

# Honorifics that precede a name. They are not replaced.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Case-insensitive phrases that precede a name. They are not replaced either.
NAME_INTRODUCTIONS = [
    "full name:",
    "last name:",
    "my name is",
    "surname:",
    "je m'appelle",
    "nom de famille :",
    "ich heiße",
    "mein Name ist",
    "Nachname:",
    "apellido:",
    "me llamo",
    "mi nombre es",
    "меня зовут",
]

# Family name suffixes that indicate gender and are therefore preserved in surrogates.
GENDERED_ENDINGS = "ová ska ski ева ова ина ская ев ов ин ский ου ος ης".split()

# Street types by language, and the particles that may join them to a street name. Neither is replaced.
STREET_TYPES = {
    "English": "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street".split(),
    "French": "allée avenue boulevard chemin impasse quai rue".split(),
    "German": "allee gasse platz strasse straße weg".split(),
    "Spanish": "Avenida Calle Camino Paseo Plaza".split(),
}
STREET_PARTICLES = "de del des du la las los".split()

# Letters for the even and odd positions of a surrogate, by script: consonants and vowels where the script has both.
LETTERS = {
    "Latin": ("bcdfghjklmnprstvwz", "aeiou"),
    "Cyrillic": ("бвгджзклмнпрстфхчш", "аеиоу"),
    "Greek": ("βγδζθκλμνξπρτφχ", "αεηιου"),
    "Arabic": ("بتجحدرزسشعفقكلمن", "اوي"),
    "Hebrew": ("בגדזחטלסקרשת", "אהוי"),
    "Devanagari": ("कगचजतदनपबम", "यरलवसह"),
    "Han": ("丁于冯刘吴周孙张李杨王赵陈黄", "东伟华安平强文明林海玉秀芳英"),
    "Hangul": ("강김박신오윤이임장정조최한", "민서수영우은준지진현호희"),
    "Hiragana": ("かきくけこさしすせそ", "なにぬねのまみむめも"),
    "Katakana": ("カキクケコサシスセソ", "ナニヌネノマミムメモ"),
}
