"""Test that the README examples run and its settings and package layout match the code."""

import re
from pathlib import Path

from featureloom import settings

ROOT = Path(__file__).resolve().parents[1]
README = (ROOT / "README.md").read_text()


def test_readme_examples_run(spark, awkward_dir, tmp_path):
    inbox_dir = f"{tmp_path}/inbox"
    spark.sql("SELECT 1L AS reading_id, 20D AS temperature").write.parquet(inbox_dir)
    scope = {
        "spark": spark,
        "data_dir": awkward_dir,
        "work_dir": tmp_path,
        "inbox_dir": inbox_dir,
    }
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(example, scope)
    assert spark.read.parquet(f"{tmp_path}/scores").count() == 1


def test_every_setting_is_listed_with_its_default():
    limits = [
        value
        for value in vars(settings).values()
        if isinstance(value, settings.IntSetting)
    ]
    assert all(f"| `{limit.key}` | {limit.default} |" in README for limit in limits)


def test_packages_do_not_import_from_higher_layers():
    layers = re.findall(r"^\| `(\w+)` \|", README, re.MULTILINE)
    assert len(layers) == 6
    for index, layer in enumerate(layers):
        for module in (ROOT / "featureloom" / layer).rglob("*.py"):
            imported = re.findall(
                r"^from featureloom\.(\w+)", module.read_text(), re.MULTILINE
            )
            assert not set(imported) & set(layers[index + 1 :]), module
