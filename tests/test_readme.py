import re
from pathlib import Path

README = Path(__file__).parents[1] / "README.md"


def test_readme_examples_run(spark, made_up_dir, tmp_path):
    namespace = {"spark": spark, "data": made_up_dir, "out": tmp_path}
    for example in re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL):
        exec(example, namespace)
    assert namespace["report"].count() == 4
    assert not any(namespace[table].isEmpty() for table in ("scores", "counts", "late"))
