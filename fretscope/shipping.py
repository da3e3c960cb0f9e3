"""Distribute this library's code to the executors, so that it only needs to be installed where jobs are submitted."""

import uuid
import zipfile
from functools import cache
from importlib.resources import files
from pathlib import Path

from pyspark import SparkContext, SparkFiles


def write_code_archive(suffix: str, members: dict[str, bytes]) -> str:
    """Write a zip archive to the SparkFiles directory, which Spark serves to executors and cleans up on shutdown."""
    path = Path(
        SparkFiles.getRootDirectory(),
        "fretscope-code",
        f"fretscope-{uuid.uuid4().hex}{suffix}",
    )
    path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(path, "x") as archive:
        for member, content in members.items():
            archive.writestr(member, content)
    return str(path)


@cache
def ship_package(context: SparkContext) -> None:
    """Make this package importable on Python workers. If it was loaded from an archive, it is already shipped."""
    package = Path(__file__).parent
    if package.is_dir():
        members = {
            path.relative_to(package.parent).as_posix(): path.read_bytes()
            for path in package.rglob("*.py")
        }
        context.addPyFile(write_code_archive(".zip", members))


@cache
def ship_java(context: SparkContext, package: str, file_name: str):
    """Compile a package's Java file with Spark's bundled Janino, ship it as a JAR, and return the class loader."""
    compiler = context._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(files(package).joinpath(file_name).read_text())
    classes = {
        f"{name.replace('.', '/')}.class": bytes(code)
        for name, code in compiler.getBytecodes().items()
    }
    context._jsc.addJar(write_code_archive(".jar", classes))
    return compiler.getClassLoader()
