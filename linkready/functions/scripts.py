"""Built-in romanization rules for non-Latin scripts, mostly derived from Unicode character names.

Unicode character names are immutable, so the rules do not depend on installed packages.
Each rule is keyed by its source letters and whether it applies only at the end of a word.
"""

import re
import unicodedata
from collections.abc import Iterator
from functools import cache

from linkready.functions.folding import latin_spelling

Rules = dict[tuple[str, bool], str]

# Conventional Greek and Cyrillic romanizations, which cannot be derived from character names.
_GREEK = """
    αa βv γg δd εe ζz ηi θth ιi κk λl μm νn ξx οo πp ρr ςs σs τt υy φf χch ψps ωo
    αυav αύav ευev εύev ουou ούou"""
_CYRILLIC = """
    аa бb вv гg дd еe жzh зz иi йi кk лl мm нn оo пp рr сs тt уu фf хkh цts чch шsh щshch ъ ыy ь
    эe юyu яya ђdj єye ѕdz іi јj љlj њnj ћc џdz ґg ғg қq ңng үu ұu һh әa өo"""

# Mandarin readings of the most common characters in Chinese names. Unicode names omit readings.
_HAN = """
    王wang 李li 张zhang 張zhang 刘liu 劉liu 陈chen 陳chen 杨yang 楊yang 黄huang 黃huang 赵zhao 趙zhao
    吴wu 吳wu 周zhou 徐xu 孙sun 孫sun 马ma 馬ma 朱zhu 胡hu 郭guo 何he 林lin 高gao 罗luo 羅luo 郑zheng
    鄭zheng 梁liang 谢xie 謝xie 宋song 唐tang 许xu 許xu 韩han 邓deng 冯feng 曹cao 彭peng 曾zeng 肖xiao
    田tian 董dong 潘pan 袁yuan 蔡cai 蒋jiang 余yu 于yu 杜du 叶ye 程cheng 魏wei 苏su 吕lu 丁ding 任ren
    卢lu 姚yao 沈shen 钟zhong 姜jiang 崔cui 谭tan 陆lu 范fan 汪wang 廖liao 石shi 金jin 夏xia 方fang
    白bai 秦qin 江jiang 伟wei 偉wei 芳fang 娜na 秀xiu 英ying 敏min 静jing 丽li 强qiang 磊lei 军jun
    洋yang 勇yong 艳yan 杰jie 娟juan 涛tao 明ming 超chao 兰lan 霞xia 平ping 刚gang 桂gui 华hua 文wen
    玉yu 建jian 国guo 志zhi 小xiao 晓xiao 红hong 梅mei 海hai 春chun 美mei 子zi 宇yu 浩hao 欣xin 怡yi
    婷ting 佳jia 俊jun 德de 永yong 云yun 龙long 东dong 辉hui 玲ling 燕yan 鹏peng 飞fei 雪xue 慧hui"""

# Overrides for kana whose Hepburn romanization differs from their Unicode name.
_HEPBURN = {
    "si": "shi",
    "ti": "chi",
    "tu": "tsu",
    "hu": "fu",
    "zi": "ji",
    "di": "ji",
    "du": "zu",
}

# Conventional spellings in Indian names that differ from the Unicode character names.
# Doubled letters are handled separately.
_INDIC_SOUNDS = {
    "ca": "cha",
    "cha": "chha",
    "ssa": "sha",
    "r": "ri",
    "rr": "ri",
    "l": "li",
}
_INDIC_SIGNS = {
    "ANUSVARA": "n",
    "CANDRABINDU": "n",
    "BINDI": "n",
    "TIPPI": "n",
    "VISARGA": "h",
}
# The northern scripts, Devanagari to Gujarati, drop the inherent vowel at the end of a word.
_INDIC_BLOCKS = range(0x900, 0xD80, 0x80)
_NORTHERN_BLOCKS = range(0x900, 0xB00, 0x80)

_UNICODE_NAME_SOUND_PATTERN = re.compile(
    r"""(?:TIFINAGH\ LETTER\ (?:\S+\ )*YA?|.*(?:SYLLABLE|SYLLABICS|SARA|VOWEL\ SIGN)\ (?:\S+\ )*)
        ([A-Z]+)$
      | .*?(?:LETTER|CHARACTER)\ (?:(?:FINAL|SMALL|CAPITAL|FARSI)\ )*([^AEIOU\W\d]+|[AEIOU])""",
    re.VERBOSE,
)


@cache
def built_in_rules() -> Rules:
    """Return lowercase romanizations for letters in any case, composed or decomposed."""
    romanizations = (
        dict(_derive_rules_from_unicode_names())
        | dict(_generate_alphabet_rules())
        | dict(_generate_kana_rules())
    )
    romanizations |= {letter: f"{reading} " for letter, reading in _table(_HAN).items()}
    rules = {(letters, False): text for letters, text in romanizations.items()} | dict(
        _generate_indic_rules()
    )
    decomposed = {
        (unicodedata.normalize("NFD", letters), word_end): text
        for (letters, word_end), text in rules.items()
    }
    rules |= {(letter, False): text for letter, text in _generate_hangul_rules()}
    return {
        key: text
        for key, text in (decomposed | rules).items()
        if not key[0][0].isascii()
    }


def iter_letter_variants() -> Iterator[tuple[str, str]]:
    """Yield (variant, normalized form) pairs for letters such as half-width kana and capitals."""
    for character in map(chr, range(0x80, 0x30000)):
        normalized = unicodedata.normalize("NFKC", character)
        normalized = character.lower() if normalized == character else normalized
        if normalized != character and unicodedata.category(character)[0] in "LM":
            yield character, normalized


def _table(text: str) -> dict[str, str]:
    return dict(re.findall(r"([^\sa-z]+)([a-z]*)", text))


def _iter_named_characters(code_points: range) -> Iterator[tuple[str, str]]:
    """Yield (character, Unicode name) for each letter or mark in the range."""
    for character in map(chr, code_points):
        if unicodedata.category(character)[0] in "LM":
            yield character, unicodedata.name(character, "")


def _last_word(name: str) -> str:
    return name.rpartition(" ")[2].lower()


def _derive_rules_from_unicode_names() -> Iterator[tuple[str, str]]:
    """Romanize syllables and vowels by their Unicode name, and letters by its initial sound."""
    for character, name in _iter_named_characters(range(0x80, 0xAC00)):
        is_normalized = unicodedata.is_normalized("NFKC", character)
        if name.startswith("LATIN") and (text := latin_spelling(character)).isascii():
            yield character, text.lower()
        elif is_normalized and (match := _UNICODE_NAME_SOUND_PATTERN.match(name)):
            yield character, (match[1] or match[2]).lower()


def _generate_alphabet_rules() -> Iterator[tuple[str, str]]:
    romanizations = _table(_GREEK + _CYRILLIC)
    for character, _ in (
        *_iter_named_characters(range(0x370, 0x530)),
        *_iter_named_characters(range(0x1F00, 0x2000)),
    ):
        if (
            base := unicodedata.normalize("NFD", character.lower())[0]
        ) in romanizations:
            yield character, romanizations[base]
    for letters, text in romanizations.items():
        yield from dict.fromkeys(
            (letters, letters.title(), letters.upper()), text
        ).items()


def _generate_hangul_rules() -> Iterator[tuple[str, str]]:
    """Yield rules for Hangul syllables and their initial, vowel and final jamo.

    Jamo romanizations are derived from syllables with the vowel A or the silent initial IEUNG.
    """
    syllables = {
        letter: _last_word(name)
        for letter, name in _iter_named_characters(range(0xAC00, 0xD7A4))
    }
    yield from syllables.items()
    silent_initial = "\N{HANGUL CHOSEONG IEUNG}"
    vowel_a = "\N{HANGUL JUNGSEONG A}"
    for syllable, text in syllables.items():
        initial, vowel, *final = unicodedata.normalize("NFD", syllable)
        if vowel == vowel_a and not final:
            yield initial, text[:-1]
        if initial == silent_initial and not final:
            yield vowel, text
        if (initial, vowel) == (silent_initial, vowel_a) and final:
            yield final[0], text[1:]


def _generate_kana_rules() -> Iterator[tuple[str, str]]:
    """Yield rules for hiragana and katakana.

    A small kana replaces the preceding vowel, and a small TU (sokuon) doubles the next consonant.
    """
    for code_points in (range(0x3041, 0x3097), range(0x30A1, 0x30FB)):
        regular_kana, small_kana = {}, {}
        for kana, name in _iter_named_characters(code_points):
            sound = _last_word(name)
            (small_kana if "SMALL" in name else regular_kana)[kana] = _HEPBURN.get(
                sound, sound
            )
        syllables = regular_kana | {
            kana + glide: re.sub("(sh|ch|j)y", r"\1", (stem or "w") + suffix)
            for kana, sound in regular_kana.items()
            for glide, suffix in small_kana.items()
            if sound != "n" and re.fullmatch("y?[aeiou]", suffix)
            for stem in ["y" if sound == "i" else sound[:-1]]
        }
        sokuon = next(kana for kana, sound in small_kana.items() if sound == "tsu")
        yield from (small_kana | syllables | {sokuon: ""}).items()
        for letters, sound in syllables.items():
            if sound[0] not in "aeiou":
                yield sokuon + letters, sound[0].replace("c", "t") + sound


def _generate_indic_rules() -> Iterator[tuple[tuple[str, bool], str]]:
    """Yield rules for Indic scripts.

    A consonant has an inherent A unless a vowel sign replaces it or a virama suppresses it.
    """
    for block in _INDIC_BLOCKS:
        consonants, vowel_signs, nukta = {}, {"": "a"}, ""
        for character, name in _iter_named_characters(range(block, block + 0x80)):
            word = _last_word(name)
            sound = _INDIC_SOUNDS.get(word) or re.sub(r"(.)\1+", r"\1", word)
            if "VOWEL SIGN" in name or word == "virama":
                vowel_signs[character] = "" if word == "virama" else sound
            elif word == "nukta":
                nukta = character
            elif "LETTER" not in name:
                yield (character, False), _INDIC_SIGNS.get(word.upper(), "")
            elif sound != "a" and sound.endswith("a"):
                consonants[character] = sound[:-1]
            else:
                yield (character, False), sound
        nukta_forms = {letter + nukta: stem for letter, stem in consonants.items()}
        decomposed = {
            unicodedata.normalize("NFD", c): stem for c, stem in consonants.items()
        }
        for letters, stem in (nukta_forms | decomposed | consonants).items():
            yield from (
                ((letters + sign, False), stem + vowel)
                for sign, vowel in vowel_signs.items()
            )
            if block in _NORTHERN_BLOCKS:
                yield (letters, True), stem
