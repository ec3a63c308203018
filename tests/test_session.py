"""Side outputs lie where every executor can read them."""

from types import SimpleNamespace

from parcelwise.session import _is_local, checkpoint_dir, output_dir


def test_side_outputs_go_to_the_shared_folder(spark):
    first, second = output_dir(spark, "report"), output_dir(spark, "report")
    assert first.startswith(checkpoint_dir(spark)) and first != second


def test_only_a_single_process_counts_as_local():
    def session(master):
        return SimpleNamespace(sparkContext=SimpleNamespace(master=master))

    assert _is_local(session("local")) and _is_local(session("local[*]"))
    assert not _is_local(session("local-cluster[3,2,3000]")) and not _is_local(session("yarn"))
