"""Lowercase word lists used as positive and negative PII cues, in English, German, French and Spanish."""

CUES = {
    "title": "mr mrs ms miss dr prof professor sir herr frau monsieur madame mme señor señora sr sra",
    "greeting": "dear hi hello hallo bonjour hola thanks regards sincerely cheers",
    "naming": "name signed author cc attn",
    "contact": "contact ask asked email met meet tell told thank invited interviewed by colleague friend neighbour",
    "speech": "said says wrote writes replied explained added sagte",
    "secret": "token password passwd passphrase pwd passwort contraseña secret apikey key bearer",
    "phone": "phone tel telephone telefon téléphone teléfono mobile fax call",
    "address": "street avenue road lane drive boulevard",
    "institution": "university college school institute hospital press bank company corporation inc ltd gmbh group "
    "foundation museum council software systems labs services support airport station park",
    "given_name": "adam ahmed aisha alan albert alex alexander ali alice amanda amir amy ana andrea andrew angela anna "
    "anne anthony antonio arjun barbara ben benjamin brian carlos carmen carol catherine charles charlotte chris "
    "christopher claire daniel david deborah diana diego dmitri edward elena elizabeth emily emma eric fatima "
    "fernando francesca françois george giovanni hannah hans hassan helen henry hiroshi ibrahim ingrid isabel ivan "
    "jacob jacques james jane jason javier jean jennifer jessica john jonathan jorge josé joseph juan julia jürgen "
    "karen karl kate kenji kevin klaus laura lars linda lisa louis lucas lucía luis manuel marco margaret maria marie "
    "martin mary matthew mehmet michael michelle miguel mohammed muhammad nancy natalia nicolas nicole olga oliver "
    "olivia omar pablo patricia patrick paul pedro peter pierre rachel rahul raj rebecca richard robert ruth ryan "
    "samuel sandra sara sarah simon sofia sophie stefan stephen steven susan thomas timothy tom william yuki",
}

# Conjunctions link two names; copulas link a cue word to its value.
CONJUNCTIONS = "and or und oder et ou"
COPULAS = "is ist est es"

# Function words, which are not names even when capitalised at the start of a sentence.
FUNCTION_WORDS = (
    "about after all also although an and any are as at because before both but by can could did does each either "
    "every for from had has have here his how however if in into is it its many most my no none nor not note of on "
    "once only or other otherwise our please she should since so some such than that the their then there these they "
    "this those though thus to unless until was we were what when where whether which while who why with without "
    "would yes you your aber auch das dem den der die ein eine es für ich ist mit nicht oder sie und wenn wir avec ce "
    "cette dans elle est et il je les mais nous ou pour que un une vous con el en las los para pero por una"
)
