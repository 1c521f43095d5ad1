import re
from pathlib import Path

from tonewright import llm

README = Path(llm.__file__).with_name("README.md")


def test_readme_examples_run(spark, sample_dir, tmp_path):
    namespace = {"spark": spark, "data": sample_dir, "out": tmp_path}
    for example in re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL):
        exec(example, namespace)
    assert len(namespace["sequence"]) == 2048
    assert namespace["share_found"] > 0.9
