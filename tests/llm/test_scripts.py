"""Lines of running text pass in every script; menus do not."""

from __future__ import annotations

import pytest

from ledgerline.llm.line_quality import line_failure


@pytest.mark.parametrize("line", [
    "यह एक साधारण वाक्य है। यह दूसरा है।", "هل هذه جملة عادية؟", "یہ ایک عام جملہ ہے۔", "นี่คือประโยคธรรมดา", "Սա սովորական նախադասություն է։",
    "这是一个普通的句子。", "ይህ ተራ ዓረፍተ ነገር ነው።", "នេះជាប្រយោគធម្មតា។", "This is a plain sentence.",
])
def test_sentences_pass(line):
    assert line_failure(line) is None


@pytest.mark.parametrize("line", ["Home | News | Sport | About", "Products and prices", "मुख्य पृष्ठ समाचार", "الصفحة الرئيسية"])
def test_menus_and_headings_fail(line):
    assert line_failure(line)
