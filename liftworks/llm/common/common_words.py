"""Stop words expected in natural-language prose."""

# Frequent articles, prepositions, conjunctions, pronouns and auxiliaries, by language.
_BY_LANGUAGE = {
    "English": "a an and are as at be by for from had has have in is it not of on or that the this"
    " to was were with",
    "French": "au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une",
    "German": "auf das dem den der des die ein eine es für im in ist mit nicht sich und von zu",
    "Spanish": "al con de del el en es la las lo los no para por que se su un una y",
}

COMMON_WORDS = tuple(
    sorted({word for words in _BY_LANGUAGE.values() for word in words.split()})
)
